-- Cleaned provider table: current files, header lines dropped, one advanced and one per-game
-- line per league, season and provider id (most games, then the total line, then smallest team).
WITH adv_files AS (
    SELECT league, season, source_file FROM (SELECT DISTINCT league, season, source_file, exported_at FROM ref_advanced)
    QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY exported_at DESC, source_file DESC) = 1
), pg_files AS (
    SELECT league, season, source_file FROM (SELECT DISTINCT league, season, source_file, exported_at FROM ref_pergame)
    QUALIFY row_number() OVER (PARTITION BY league, season ORDER BY exported_at DESC, source_file DESC) = 1
), adv AS (
    SELECT a.*,
        CASE WHEN regexp_full_match(trim(g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(g, ' ') AS DOUBLE) END AS g_num
    FROM ref_advanced a JOIN adv_files USING (league, season, source_file)
    WHERE regexp_full_match(trim(rk, ' '), '[0-9]+')
    QUALIFY row_number() OVER (
        PARTITION BY league, season, player_additional
        ORDER BY g_num DESC NULLS LAST, CASE WHEN tm = 'TOT' THEN 0 ELSE 1 END, tm) = 1
), pg AS (
    SELECT p.*,
        CASE WHEN regexp_full_match(trim(g, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(g, ' ') AS DOUBLE) END AS g_num
    FROM ref_pergame p JOIN pg_files USING (league, season, source_file)
    WHERE regexp_full_match(trim(rk, ' '), '[0-9]+') AND player_additional IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league, season, player_additional
        ORDER BY g_num DESC NULLS LAST, CASE WHEN tm = 'TOT' THEN 0 ELSE 1 END, tm) = 1
)
SELECT
    adv.league, CAST(substr(adv.season, 1, 4) AS INTEGER) AS season, adv.player_additional, adv.exported_at,
    trim(strip_accents(lower(trim(adv.player, ' '))), ' ') AS player, adv.pos, adv.tm,
    CASE WHEN regexp_full_match(trim(adv.age, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.age, ' ') AS DOUBLE) END AS age,
    adv.g_num AS g,
    CASE WHEN regexp_full_match(trim(adv.mp, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.mp, ' ') AS DOUBLE) END AS mp,
    CASE WHEN regexp_full_match(trim(adv.per, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.per, ' ') AS DOUBLE) END AS per,
    CASE WHEN regexp_full_match(trim(adv.ts_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.ts_pct, ' ') AS DOUBLE) END AS ts_pct,
    CASE WHEN regexp_full_match(trim(adv.three_par, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.three_par, ' ') AS DOUBLE) END AS three_par,
    CASE WHEN regexp_full_match(trim(adv.ftr, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.ftr, ' ') AS DOUBLE) END AS ftr,
    CASE WHEN regexp_full_match(trim(adv.orb_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.orb_pct, ' ') AS DOUBLE) END AS orb_pct,
    CASE WHEN regexp_full_match(trim(adv.drb_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.drb_pct, ' ') AS DOUBLE) END AS drb_pct,
    CASE WHEN regexp_full_match(trim(adv.trb_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.trb_pct, ' ') AS DOUBLE) END AS trb_pct,
    CASE WHEN regexp_full_match(trim(adv.ast_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.ast_pct, ' ') AS DOUBLE) END AS ast_pct,
    CASE WHEN regexp_full_match(trim(adv.stl_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.stl_pct, ' ') AS DOUBLE) END AS stl_pct,
    CASE WHEN regexp_full_match(trim(adv.blk_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.blk_pct, ' ') AS DOUBLE) END AS blk_pct,
    CASE WHEN regexp_full_match(trim(adv.tov_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.tov_pct, ' ') AS DOUBLE) END AS tov_pct,
    CASE WHEN regexp_full_match(trim(adv.usg_pct, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.usg_pct, ' ') AS DOUBLE) END AS usg_pct,
    CASE WHEN regexp_full_match(trim(adv.ows, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.ows, ' ') AS DOUBLE) END AS ows,
    CASE WHEN regexp_full_match(trim(adv.dws, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.dws, ' ') AS DOUBLE) END AS dws,
    CASE WHEN regexp_full_match(trim(adv.ws, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.ws, ' ') AS DOUBLE) END AS ws,
    CASE WHEN regexp_full_match(trim(adv.ws_48, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.ws_48, ' ') AS DOUBLE) END AS ws_48,
    CASE WHEN regexp_full_match(trim(adv.obpm, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.obpm, ' ') AS DOUBLE) END AS obpm,
    CASE WHEN regexp_full_match(trim(adv.dbpm, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.dbpm, ' ') AS DOUBLE) END AS dbpm,
    CASE WHEN regexp_full_match(trim(adv.bpm, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.bpm, ' ') AS DOUBLE) END AS bpm,
    CASE WHEN regexp_full_match(trim(adv.vorp, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(adv.vorp, ' ') AS DOUBLE) END AS vorp,
    CASE WHEN regexp_full_match(trim(pg.pts, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pg.pts, ' ') AS DOUBLE) END AS pts,
    CASE WHEN regexp_full_match(trim(pg.ast, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pg.ast, ' ') AS DOUBLE) END AS ast,
    CASE WHEN regexp_full_match(trim(pg.trb, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pg.trb, ' ') AS DOUBLE) END AS trb,
    CASE WHEN regexp_full_match(trim(pg.stl, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pg.stl, ' ') AS DOUBLE) END AS stl,
    CASE WHEN regexp_full_match(trim(pg.blk, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(pg.blk, ' ') AS DOUBLE) END AS blk,
    CASE WHEN upper(adv.pos) LIKE '%SF%' OR upper(adv.pos) LIKE '%PF%' OR upper(adv.pos) LIKE '%C%' THEN 1 ELSE 0 END AS is_frontcourt
FROM adv LEFT JOIN pg USING (league, season, player_additional)
