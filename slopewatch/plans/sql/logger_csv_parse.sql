WITH f AS (
  SELECT file_name, fetched_at, regexp_replace(body, '^' || chr(65279), '') AS b FROM logger_files
), s AS (
  SELECT file_name, fetched_at, string_split(b, chr(10)) AS pieces,
         len(string_split(b, chr(10))) - CASE WHEN b = '' OR ends_with(b, chr(10)) THEN 1 ELSE 0 END AS n
  FROM f
), l AS (
  SELECT file_name, fetched_at, pieces, unnest(range(greatest(18, n - 4319), n + 1)) AS line_no FROM s
), r AS (
  SELECT l.file_name, l.fetched_at, CAST(l.line_no AS INTEGER) AS line_no, m.device_id,
         regexp_replace(pieces[line_no], '\r$', '') AS raw
  FROM l JOIN logger_manifest m ON m.file_name = l.file_name
), t AS (
  SELECT *, string_split(raw, ',') AS fields,
         CASE WHEN regexp_matches(string_split(raw, ',')[1], '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$')
              THEN regexp_extract(string_split(raw, ',')[1], '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y', 'mo', 'd', 'h', 'mi', 's'])
              WHEN regexp_matches(string_split(raw, ',')[1], '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$')
              THEN regexp_extract(string_split(raw, ',')[1], '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y', 'mo', 'd', 'h', 'mi', 's'])
         END AS p
  FROM r WHERE raw <> ''
), typed AS (
  SELECT file_name, fetched_at, line_no, device_id, raw,
         CASE WHEN p IS NOT NULL AND CAST(p.h AS INTEGER) < 24 AND CAST(p.mi AS INTEGER) < 60 AND CAST(p.s AS INTEGER) < 60
              THEN TRY_CAST(printf('%s-%02d-%02d %02d:%02d:%02d', p.y, CAST(p.mo AS INTEGER), CAST(p.d AS INTEGER),
                                   CAST(p.h AS INTEGER), CAST(p.mi AS INTEGER), CAST(p.s AS INTEGER)) AS TIMESTAMP) END AS ts,
         TRY_CAST(fields[3] AS DECIMAL(18, 5)) AS ch1, TRY_CAST(fields[4] AS DECIMAL(18, 5)) AS ch2,
         TRY_CAST(fields[5] AS DECIMAL(18, 5)) AS ch3, TRY_CAST(fields[6] AS DECIMAL(18, 5)) AS ch4
  FROM t
), w AS (
  SELECT *, CASE WHEN ts IS NOT NULL THEN min(line_no) OVER (PARTITION BY file_name, fetched_at, device_id, ts) END AS winner_line_no
  FROM typed
)
SELECT file_name, fetched_at, line_no, device_id, ts, ch1, ch2, ch3, ch4
FROM w WHERE ts IS NOT NULL AND line_no = winner_line_no
