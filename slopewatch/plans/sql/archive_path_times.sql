WITH p AS (
  SELECT path, string_split(path, '/') AS parts FROM report_files
), q AS (
  SELECT path,
         CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 2] END AS y,
         CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS md,
         CASE WHEN len(parts) >= 3 THEN split_part(parts[len(parts)], '_', 1) END AS hm
  FROM p
), t AS (
  SELECT path,
         CASE WHEN regexp_full_match(y, '\d{4}') AND regexp_full_match(md, '\d{4}') AND regexp_full_match(hm, '\d{4}')
              THEN TRY_STRPTIME(y || md || hm, '%Y%m%d%H%M') END AS file_time
  FROM q
)
SELECT path, file_time, CASE WHEN file_time IS NOT NULL THEN minute(file_time) % 10 = 0 END AS on_slot,
       ends_with(path, '.xml') AS is_xml
FROM t
