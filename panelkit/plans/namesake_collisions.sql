-- Name keys held by more than one row on either side within a league-season.
WITH ka AS (
    SELECT league, season, player, count(*) AS na FROM clean_league WHERE player IS NOT NULL GROUP BY ALL
), kb AS (
    SELECT league, season, player, count(*) AS nb FROM clean_provider WHERE player IS NOT NULL GROUP BY ALL
)
SELECT coalesce(ka.league, kb.league) AS league, coalesce(ka.season, kb.season) AS season,
    coalesce(ka.player, kb.player) AS player,
    CAST(coalesce(na, 0) AS BIGINT) AS n_league_rows, CAST(coalesce(nb, 0) AS BIGINT) AS n_provider_rows,
    CAST(coalesce(na, 0) * coalesce(nb, 0) AS BIGINT) AS n_pairs
FROM ka FULL JOIN kb ON ka.league = kb.league AND ka.season = kb.season AND ka.player = kb.player
WHERE coalesce(na, 0) > 1 OR coalesce(nb, 0) > 1
