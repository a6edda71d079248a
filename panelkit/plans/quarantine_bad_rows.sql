-- League lines that cannot be cleaned, once per file and line number, with the first failing rule.
SELECT DISTINCT source_file, row_index,
    CASE
        WHEN NOT coalesce(regexp_full_match(trim(row_index, ' '), '[0-9]+'), false) THEN 'header'
        WHEN player IS NULL OR trim(player, ' ') = '' THEN 'no_name'
        WHEN NOT coalesce(regexp_full_match(trim(gp, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
            OR CAST(trim(gp, ' ') AS DOUBLE) < 0 THEN 'bad_games'
    END AS reason
FROM league_players
WHERE NOT coalesce(regexp_full_match(trim(row_index, ' '), '[0-9]+'), false)
    OR player IS NULL OR trim(player, ' ') = ''
    OR NOT coalesce(regexp_full_match(trim(gp, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
    OR TRY_CAST(trim(gp, ' ') AS DOUBLE) < 0
