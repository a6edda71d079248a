-- Provider rows without a league row of equal league, season and name key.
SELECT b.league, b.season, b.player_additional, b.player, b.tm, b.g
FROM clean_provider b
WHERE NOT EXISTS (
    SELECT 1 FROM clean_league a
    WHERE a.league = b.league AND a.season = b.season AND a.player = b.player
)
