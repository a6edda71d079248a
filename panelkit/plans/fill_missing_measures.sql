-- Cleaned league rows with null measures and win percentage replaced by zero.
SELECT league, season, row_index, exported_at, player, team,
    coalesce(age, 0.0) AS age, coalesce(gp, 0.0) AS gp, coalesce(w, 0.0) AS w, coalesce(l, 0.0) AS l,
    coalesce(win_pct, 0.0) AS win_pct, winner,
    coalesce(min, 0.0) AS min, coalesce(offrtg, 0.0) AS offrtg, coalesce(defrtg, 0.0) AS defrtg,
    coalesce(netrtg, 0.0) AS netrtg, coalesce(ast_pct, 0.0) AS ast_pct, coalesce(ast_to, 0.0) AS ast_to,
    coalesce(ast_ratio, 0.0) AS ast_ratio, coalesce(oreb_pct, 0.0) AS oreb_pct, coalesce(dreb_pct, 0.0) AS dreb_pct,
    coalesce(reb_pct, 0.0) AS reb_pct, coalesce(to_ratio, 0.0) AS to_ratio, coalesce(efg_pct, 0.0) AS efg_pct,
    coalesce(ts_pct, 0.0) AS ts_pct, coalesce(usg_pct, 0.0) AS usg_pct, coalesce(pace, 0.0) AS pace,
    coalesce(pie, 0.0) AS pie, coalesce(poss, 0.0) AS poss
FROM clean_league
