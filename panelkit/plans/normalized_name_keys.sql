-- Every raw spelling of a player name on non-header lines, with its linking key and line count.
SELECT 'league' AS source, player AS raw_name, trim(strip_accents(lower(trim(player, ' '))), ' ') AS name_key,
    CAST(count(*) AS BIGINT) AS n_lines
FROM league_players
WHERE player IS NOT NULL AND regexp_full_match(trim(row_index, ' '), '[0-9]+')
GROUP BY player
UNION ALL
SELECT 'provider', player, trim(strip_accents(lower(trim(player, ' '))), ' '), CAST(count(*) AS BIGINT)
FROM ref_advanced
WHERE player IS NOT NULL AND regexp_full_match(trim(rk, ' '), '[0-9]+')
GROUP BY player
