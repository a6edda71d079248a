-- League rows without a provider row of equal league, season and name key.
SELECT a.league, a.season, a.row_index, a.player, a.team, a.gp
FROM clean_league a
WHERE NOT EXISTS (
    SELECT 1 FROM clean_provider b
    WHERE b.league = a.league AND b.season = a.season AND b.player = a.player
)
