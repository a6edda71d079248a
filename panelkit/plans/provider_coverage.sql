-- Per league-season: rows on each side, linked pairs, unmatched rows and ambiguous keys.
WITH seasons AS (
    SELECT DISTINCT league, season FROM clean_league
    UNION SELECT DISTINCT league, season FROM clean_provider
), pairs AS (
    SELECT a.league, a.season, count(*) AS n_pairs
    FROM clean_league a JOIN clean_provider b USING (league, season, player)
    GROUP BY ALL
), keys AS (
    SELECT league, season, player, sum(CASE WHEN side = 'a' THEN 1 ELSE 0 END) AS na,
        sum(CASE WHEN side = 'b' THEN 1 ELSE 0 END) AS nb
    FROM (SELECT league, season, player, 'a' AS side FROM clean_league
          UNION ALL SELECT league, season, player, 'b' FROM clean_provider)
    WHERE player IS NOT NULL
    GROUP BY ALL
)
SELECT s.league, s.season,
    CAST((SELECT count(*) FROM clean_league a WHERE a.league = s.league AND a.season = s.season) AS BIGINT) AS n_league,
    CAST((SELECT count(*) FROM clean_provider b WHERE b.league = s.league AND b.season = s.season) AS BIGINT) AS n_provider,
    CAST(coalesce((SELECT n_pairs FROM pairs p WHERE p.league = s.league AND p.season = s.season), 0) AS BIGINT) AS n_pairs,
    CAST((SELECT count(*) FROM clean_league a WHERE a.league = s.league AND a.season = s.season AND NOT EXISTS (
        SELECT 1 FROM clean_provider b WHERE b.league = a.league AND b.season = a.season AND b.player = a.player)) AS BIGINT)
        AS n_league_unmatched,
    CAST((SELECT count(*) FROM clean_provider b WHERE b.league = s.league AND b.season = s.season AND NOT EXISTS (
        SELECT 1 FROM clean_league a WHERE a.league = b.league AND a.season = b.season AND a.player = b.player)) AS BIGINT)
        AS n_provider_unmatched,
    CAST((SELECT count(*) FROM keys k WHERE k.league = s.league AND k.season = s.season AND (k.na > 1 OR k.nb > 1)) AS BIGINT)
        AS n_ambiguous_keys
FROM seasons s
