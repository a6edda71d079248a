-- Agreement of the measures both providers report, over keys held by exactly one row per side.
WITH ua AS (
    SELECT * FROM clean_league WHERE player IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY league, season, player) = 1
), ub AS (
    SELECT * FROM clean_provider WHERE player IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY league, season, player) = 1
), pairs AS (
    SELECT ua.age AS a_age, ub.age AS b_age, ua.ast_pct AS a_ast_pct, ub.ast_pct AS b_ast_pct,
        ua.usg_pct AS a_usg_pct, ub.usg_pct AS b_usg_pct, ua.ts_pct AS a_ts_pct, 100 * ub.ts_pct AS b_ts_pct
    FROM ua JOIN ub USING (league, season, player)
), fields AS (
    SELECT 'age' AS field, a_age AS a, b_age AS b FROM pairs
    UNION ALL SELECT 'ast_pct', a_ast_pct, b_ast_pct FROM pairs
    UNION ALL SELECT 'usg_pct', a_usg_pct, b_usg_pct FROM pairs
    UNION ALL SELECT 'ts_pct', a_ts_pct, b_ts_pct FROM pairs
)
SELECT field,
    CAST(count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS BIGINT) AS n_compared,
    CAST(count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL AND round(a, 1) = round(b, 1)) AS BIGINT) AS n_equal,
    avg(abs(a - b)) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS mean_abs_diff
FROM (SELECT * FROM fields UNION ALL SELECT field, NULL, NULL FROM (VALUES ('age'), ('ast_pct'), ('usg_pct'), ('ts_pct')) v(field))
GROUP BY field
