-- Rows per distinct value (null included) of every league measure.
WITH measures AS (
    SELECT age, gp, w, l, min, offrtg, defrtg, netrtg, ast_pct, ast_to, ast_ratio, oreb_pct,
        dreb_pct, reb_pct, to_ratio, efg_pct, ts_pct, usg_pct, pace, pie, poss
    FROM clean_league
), long AS (
    SELECT * FROM measures UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        age, gp, w, l, min, offrtg, defrtg, netrtg, ast_pct, ast_to, ast_ratio, oreb_pct, dreb_pct, reb_pct, to_ratio, efg_pct, ts_pct, usg_pct, pace, pie, poss))
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n FROM long GROUP BY column_name, value
