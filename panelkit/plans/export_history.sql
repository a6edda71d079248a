-- Files per table, league and season text, with the current file and its distinct data lines.
WITH lines AS (
    SELECT 'league_players' AS table_name, league, season, source_file, exported_at,
        row_index AS line_no, row_index || '|' AS line_key FROM league_players
    UNION ALL
    SELECT 'ref_advanced', league, season, source_file, exported_at, rk, rk || '|' || coalesce(tm, '') FROM ref_advanced
    UNION ALL
    SELECT 'ref_pergame', league, season, source_file, exported_at, rk, rk || '|' || coalesce(tm, '') FROM ref_pergame
), files AS (
    SELECT table_name, league, season, source_file, max(exported_at) AS exported_at,
        count(DISTINCT CASE WHEN regexp_full_match(trim(line_no, ' '), '[0-9]+') THEN line_key END) AS n_lines
    FROM lines GROUP BY ALL
)
SELECT table_name, league, season, CAST(count(*) AS BIGINT) AS n_files,
    min(exported_at) AS first_export, max(exported_at) AS last_export,
    arg_max(source_file, (exported_at, source_file)) AS current_file,
    CAST(arg_max(n_lines, (exported_at, source_file)) AS BIGINT) AS n_current_lines
FROM files GROUP BY ALL
