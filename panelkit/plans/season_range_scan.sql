-- Current raw league lines of seasons 2019 to 2022 with the season's start year as period.
WITH current_files AS (
    SELECT league, season, source_file FROM (SELECT DISTINCT league, season, source_file, exported_at FROM league_players)
    QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY exported_at DESC, source_file DESC) = 1
)
SELECT DISTINCT p.*, CAST(substr(p.season, 1, 4) AS INTEGER) AS period
FROM league_players p JOIN current_files USING (league, season, source_file)
WHERE regexp_full_match(trim(p.row_index, ' '), '[0-9]+')
    AND CAST(substr(p.season, 1, 4) AS INTEGER) BETWEEN 2019 AND 2022
