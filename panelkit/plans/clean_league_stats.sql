-- Cleaned league table: current file per league-season, header lines and copies dropped,
-- measures parsed as decimal numerals, win percentage and winner flag derived.
WITH files AS (
    SELECT DISTINCT league, season, source_file, exported_at FROM league_players
), current_files AS (
    SELECT league, season, source_file FROM files
    QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY exported_at DESC, source_file DESC) = 1
), lines AS (
    SELECT DISTINCT p.*
    FROM league_players p JOIN current_files USING (league, season, source_file)
    WHERE regexp_full_match(trim(p.row_index, ' '), '[0-9]+')
), typed AS (
    SELECT
        league,
        CAST(substr(season, 1, 4) AS INTEGER) AS season,
        CAST(trim(row_index, ' ') AS INTEGER) AS row_index,
        exported_at,
        trim(strip_accents(lower(trim(player, ' '))), ' ') AS player,
        lower(team) AS team,
        CASE WHEN regexp_full_match(trim(age, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(age, ' ') AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(trim(gp, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(gp, ' ') AS DOUBLE) END AS gp,
        CASE WHEN regexp_full_match(trim(w, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(w, ' ') AS DOUBLE) END AS w,
        CASE WHEN regexp_full_match(trim(l, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(l, ' ') AS DOUBLE) END AS l,
        CASE WHEN regexp_full_match(trim(min, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(min, ' ') AS DOUBLE) END AS min,
        CASE WHEN regexp_full_match(trim(offrtg, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(offrtg, ' ') AS DOUBLE) END AS offrtg,
        CASE WHEN regexp_full_match(trim(defrtg, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(defrtg, ' ') AS DOUBLE) END AS defrtg,
        CASE WHEN regexp_full_match(trim(netrtg, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(netrtg, ' ') AS DOUBLE) END AS netrtg,
        CASE WHEN regexp_full_match(trim(ast_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ast_pct, ' ') AS DOUBLE) END AS ast_pct,
        CASE WHEN regexp_full_match(trim(ast_to, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ast_to, ' ') AS DOUBLE) END AS ast_to,
        CASE WHEN regexp_full_match(trim(ast_ratio, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ast_ratio, ' ') AS DOUBLE) END AS ast_ratio,
        CASE WHEN regexp_full_match(trim(oreb_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(oreb_pct, ' ') AS DOUBLE) END AS oreb_pct,
        CASE WHEN regexp_full_match(trim(dreb_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(dreb_pct, ' ') AS DOUBLE) END AS dreb_pct,
        CASE WHEN regexp_full_match(trim(reb_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(reb_pct, ' ') AS DOUBLE) END AS reb_pct,
        CASE WHEN regexp_full_match(trim(to_ratio, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(to_ratio, ' ') AS DOUBLE) END AS to_ratio,
        CASE WHEN regexp_full_match(trim(efg_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(efg_pct, ' ') AS DOUBLE) END AS efg_pct,
        CASE WHEN regexp_full_match(trim(ts_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(ts_pct, ' ') AS DOUBLE) END AS ts_pct,
        CASE WHEN regexp_full_match(trim(usg_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(usg_pct, ' ') AS DOUBLE) END AS usg_pct,
        CASE WHEN regexp_full_match(trim(pace, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pace, ' ') AS DOUBLE) END AS pace,
        CASE WHEN regexp_full_match(trim(pie, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pie, ' ') AS DOUBLE) END AS pie,
        CASE WHEN regexp_full_match(trim(poss, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(poss, ' ') AS DOUBLE) END AS poss
    FROM lines
)
SELECT
    league, season, row_index, exported_at, player, team, age, gp, w, l,
    CASE
        WHEN gp IS NULL OR gp = 0 THEN 0.0
        WHEN w IS NULL THEN NULL
        ELSE CAST(floor((20000 * w + gp) / (2 * gp)) AS DOUBLE) / 10000
    END AS win_pct,
    CASE WHEN w > l THEN 1 ELSE 0 END AS winner,
    min, offrtg, defrtg, netrtg, ast_pct, ast_to, ast_ratio, oreb_pct, dreb_pct, reb_pct,
    to_ratio, efg_pct, ts_pct, usg_pct, pace, pie, poss
FROM typed
