-- Exact statistics of the 21 league measures per split, each value first held as a 32-bit float.
WITH measures AS (
    SELECT CASE WHEN season BETWEEN 2019 AND 2022 THEN 'train' WHEN season = 2023 THEN 'test' END AS split,
        CAST(CAST(age AS FLOAT) AS DOUBLE) AS age,
        CAST(CAST(gp AS FLOAT) AS DOUBLE) AS gp,
        CAST(CAST(w AS FLOAT) AS DOUBLE) AS w,
        CAST(CAST(l AS FLOAT) AS DOUBLE) AS l,
        CAST(CAST(min AS FLOAT) AS DOUBLE) AS min,
        CAST(CAST(offrtg AS FLOAT) AS DOUBLE) AS offrtg,
        CAST(CAST(defrtg AS FLOAT) AS DOUBLE) AS defrtg,
        CAST(CAST(netrtg AS FLOAT) AS DOUBLE) AS netrtg,
        CAST(CAST(ast_pct AS FLOAT) AS DOUBLE) AS ast_pct,
        CAST(CAST(ast_to AS FLOAT) AS DOUBLE) AS ast_to,
        CAST(CAST(ast_ratio AS FLOAT) AS DOUBLE) AS ast_ratio,
        CAST(CAST(oreb_pct AS FLOAT) AS DOUBLE) AS oreb_pct,
        CAST(CAST(dreb_pct AS FLOAT) AS DOUBLE) AS dreb_pct,
        CAST(CAST(reb_pct AS FLOAT) AS DOUBLE) AS reb_pct,
        CAST(CAST(to_ratio AS FLOAT) AS DOUBLE) AS to_ratio,
        CAST(CAST(efg_pct AS FLOAT) AS DOUBLE) AS efg_pct,
        CAST(CAST(ts_pct AS FLOAT) AS DOUBLE) AS ts_pct,
        CAST(CAST(usg_pct AS FLOAT) AS DOUBLE) AS usg_pct,
        CAST(CAST(pace AS FLOAT) AS DOUBLE) AS pace,
        CAST(CAST(pie AS FLOAT) AS DOUBLE) AS pie,
        CAST(CAST(poss AS FLOAT) AS DOUBLE) AS poss
    FROM clean_league WHERE season BETWEEN 2019 AND 2023
), long AS (
    SELECT * FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, gp, w, l, min, offrtg, defrtg, netrtg, ast_pct, ast_to, ast_ratio, oreb_pct, dreb_pct, reb_pct, to_ratio, efg_pct, ts_pct, usg_pct, pace, pie, poss))
), stats AS (
    SELECT split, column_name, CAST(avg(CAST(value AS DECIMAL(30,10))) AS DOUBLE) AS mean, stddev_samp(value) AS stddev,
        quantile_disc(value, 0.5) AS median
    FROM long GROUP BY ALL
), counts AS (
    SELECT split, column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), tied AS (
    SELECT split, column_name, value FROM counts
    QUALIFY n = max(n) OVER (PARTITION BY split, column_name)
), modes AS (
    SELECT split, column_name, value, count(*) OVER (PARTITION BY split, column_name) AS n_modes,
        row_number() OVER (PARTITION BY split, column_name ORDER BY value) AS pos
    FROM tied
)
SELECT s.split, s.column_name,
    round(s.mean, 1) AS mean, round(s.median, 1) AS median,
    (SELECT string_agg(CAST(round(m.value, 1) AS VARCHAR), ', ' ORDER BY m.value) FROM modes m
        WHERE m.split = s.split AND m.column_name = s.column_name AND m.pos <= 20) AS mode,
    CAST(coalesce((SELECT max(m.n_modes) FROM modes m WHERE m.split = s.split AND m.column_name = s.column_name), 0) AS BIGINT) AS n_modes,
    round(s.stddev, 1) AS stddev
FROM stats s
