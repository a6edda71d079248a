-- League team codes against provider team codes of single-team players linked without ambiguity.
WITH ua AS (
    SELECT * FROM clean_league WHERE player IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY league, season, player) = 1
), ub AS (
    SELECT * FROM clean_provider WHERE player IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY league, season, player) = 1
)
SELECT league, ua.team AS league_team, lower(ub.tm) AS provider_team, CAST(count(*) AS BIGINT) AS n_pairs
FROM ua JOIN ub USING (league, season, player)
WHERE ub.tm <> 'TOT' AND ua.team IS NOT NULL AND ub.tm IS NOT NULL
GROUP BY ALL
