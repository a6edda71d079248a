-- Season-total lines against the sum of the same id's other current lines.
WITH cur AS (
    SELECT league, season, source_file FROM (SELECT DISTINCT league, season, source_file, exported_at FROM ref_advanced)
    QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY exported_at DESC, source_file DESC) = 1
), lines AS (
    SELECT DISTINCT a.league, CAST(substr(a.season, 1, 4) AS INTEGER) AS season, a.player_additional, a.rk, a.tm,
        CASE WHEN regexp_full_match(trim(g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(g, ' ') AS DOUBLE) END AS g,
        CASE WHEN regexp_full_match(trim(mp, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(mp, ' ') AS DOUBLE) END AS mp
    FROM ref_advanced a JOIN cur USING (league, season, source_file)
    WHERE regexp_full_match(trim(a.rk, ' '), '[0-9]+')
), tot AS (
    SELECT * FROM lines WHERE tm = 'TOT'
    QUALIFY row_number() OVER (PARTITION BY league, season, player_additional ORDER BY g DESC NULLS LAST, rk) = 1
)
SELECT t.league, t.season, t.player_additional, t.g AS tot_games,
    coalesce(sum(coalesce(o.g, 0.0)), 0.0) AS stint_games, CAST(count(o.rk) AS BIGINT) AS n_stints,
    t.mp AS tot_mp, coalesce(sum(coalesce(o.mp, 0.0)), 0.0) AS stint_mp
FROM tot t LEFT JOIN lines o
    ON o.league = t.league AND o.season = t.season AND o.player_additional = t.player_additional
    AND NOT (o.rk = t.rk AND o.tm = t.tm)
GROUP BY t.league, t.season, t.player_additional, t.g, t.mp
