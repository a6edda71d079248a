-- Exact statistics of the 23 provider advanced measures for every season.
WITH measures AS (
    SELECT season,
        age, g, mp, per, ts_pct, three_par, ftr, orb_pct, drb_pct, trb_pct, ast_pct, stl_pct, blk_pct, tov_pct,
        usg_pct, ows, dws, ws, ws_48, obpm, dbpm, bpm, vorp
    FROM clean_provider
), long AS (
    SELECT * FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, g, mp, per, ts_pct, three_par, ftr, orb_pct, drb_pct, trb_pct, ast_pct, stl_pct, blk_pct, tov_pct, usg_pct, ows, dws, ws, ws_48, obpm, dbpm, bpm, vorp))
), stats AS (
    SELECT season, column_name, CAST(avg(CAST(value AS DECIMAL(30,10))) AS DOUBLE) AS mean, stddev_samp(value) AS stddev,
        quantile_disc(value, 0.5) AS median
    FROM long GROUP BY ALL
), counts AS (
    SELECT season, column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL
), tied AS (
    SELECT season, column_name, value FROM counts
    QUALIFY n = max(n) OVER (PARTITION BY season, column_name)
), modes AS (
    SELECT season, column_name, value, count(*) OVER (PARTITION BY season, column_name) AS n_modes,
        row_number() OVER (PARTITION BY season, column_name ORDER BY value) AS pos
    FROM tied
)
SELECT s.season, s.column_name,
    round(s.mean, 1) AS mean, round(s.median, 1) AS median,
    (SELECT string_agg(CAST(round(m.value, 1) AS VARCHAR), ', ' ORDER BY m.value) FROM modes m
        WHERE m.season = s.season AND m.column_name = s.column_name AND m.pos <= 20) AS mode,
    CAST(coalesce((SELECT max(m.n_modes) FROM modes m WHERE m.season = s.season AND m.column_name = s.column_name), 0) AS BIGINT) AS n_modes,
    round(s.stddev, 1) AS stddev
FROM stats s
