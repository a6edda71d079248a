-- Null and unparseable cells per stats column over every non-header line of the raw tables.
WITH lp AS (
    SELECT * FROM league_players WHERE regexp_full_match(trim(row_index, ' '), '[0-9]+')
), ra AS (
    SELECT * FROM ref_advanced WHERE regexp_full_match(trim(rk, ' '), '[0-9]+')
), rp AS (
    SELECT * FROM ref_pergame WHERE regexp_full_match(trim(rk, ' '), '[0-9]+')
), cells AS (
    SELECT 'league_players' AS table_name, column_name, value FROM lp UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, gp, w, l, min, offrtg, defrtg, netrtg, ast_pct, ast_to, ast_ratio, oreb_pct, dreb_pct, reb_pct,
        to_ratio, efg_pct, ts_pct, usg_pct, pace, pie, poss))
    UNION ALL
    SELECT 'ref_advanced', column_name, value FROM ra UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, g, mp, per, ts_pct, three_par, ftr, orb_pct, drb_pct, trb_pct, ast_pct, stl_pct, blk_pct, tov_pct,
        usg_pct, ows, dws, ws, ws_48, obpm, dbpm, bpm, vorp))
    UNION ALL
    SELECT 'ref_pergame', column_name, value FROM rp UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, g, gs, mp, fg, fga, fg_pct, tov, pf, pts, ast, trb, stl, blk))
)
SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS n_lines,
    CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
    CAST(count(*) FILTER (WHERE value IS NOT NULL
        AND NOT regexp_full_match(trim(value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS BIGINT) AS n_bad
FROM cells GROUP BY ALL
