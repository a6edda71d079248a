-- Per delivered file: lines, distinct lines over all columns, repeats and embedded header lines.
SELECT 'league_players' AS table_name, source_file, CAST(count(*) AS BIGINT) AS n_lines,
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM league_players d WHERE d.source_file = t.source_file)) AS BIGINT) AS n_distinct,
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM league_players d WHERE d.source_file = t.source_file)) AS BIGINT) AS n_repeated,
    CAST(sum(CASE WHEN regexp_full_match(trim(row_index, ' '), '[0-9]+') THEN 0 ELSE 1 END) AS BIGINT) AS n_header
FROM league_players t GROUP BY source_file
UNION ALL
SELECT 'ref_advanced', source_file, CAST(count(*) AS BIGINT),
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ref_advanced d WHERE d.source_file = t.source_file)) AS BIGINT),
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_advanced d WHERE d.source_file = t.source_file)) AS BIGINT),
    CAST(sum(CASE WHEN regexp_full_match(trim(rk, ' '), '[0-9]+') THEN 0 ELSE 1 END) AS BIGINT)
FROM ref_advanced t GROUP BY source_file
UNION ALL
SELECT 'ref_pergame', source_file, CAST(count(*) AS BIGINT),
    CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ref_pergame d WHERE d.source_file = t.source_file)) AS BIGINT),
    CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ref_pergame d WHERE d.source_file = t.source_file)) AS BIGINT),
    CAST(sum(CASE WHEN regexp_full_match(trim(rk, ' '), '[0-9]+') THEN 0 ELSE 1 END) AS BIGINT)
FROM ref_pergame t GROUP BY source_file
