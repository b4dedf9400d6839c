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
), good AS (
  SELECT file_name, fetched_at, line_no, device_id, ts, ch1, ch2, ch3, ch4
  FROM w WHERE ts IS NOT NULL AND line_no = winner_line_no
), landing AS (
  SELECT device_id, file_name, fetched_at, max(ts) AS landing_max FROM good GROUP BY 1, 2, 3
), marks AS (
  SELECT landing.device_id, file_name, fetched_at,
         greatest(s.stored_max, max(landing_max) OVER (PARTITION BY landing.device_id ORDER BY fetched_at, file_name
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM landing LEFT JOIN (SELECT device_id, max(ts) AS stored_max FROM logger_readings GROUP BY 1) s
    ON s.device_id = landing.device_id
), acc AS (
  SELECT g.file_name, g.fetched_at, count(*) AS accepted
  FROM good g JOIN marks k ON k.device_id = g.device_id AND k.file_name = g.file_name AND k.fetched_at = g.fetched_at
  WHERE k.mark IS NULL OR g.ts > k.mark
  GROUP BY 1, 2
), counts AS (
  SELECT file_name, fetched_at, CAST(greatest(n - 17, 0) AS BIGINT) AS lines, CAST(least(greatest(n - 17, 0), 4320) AS BIGINT) AS kept
  FROM s
), blanks AS (
  SELECT file_name, fetched_at, count(*) AS blank
  FROM (SELECT file_name, fetched_at, pieces, unnest(range(greatest(18, n - 4319), n + 1)) AS line_no FROM s)
  WHERE regexp_replace(pieces[line_no], '\r$', '') = ''
  GROUP BY 1, 2
), per AS (
  SELECT file_name, fetched_at,
         count(*) FILTER (WHERE ts IS NULL) AS bad,
         count(*) FILTER (WHERE ts IS NOT NULL AND line_no <> winner_line_no) AS duplicate,
         count(*) FILTER (WHERE ts IS NOT NULL AND line_no = winner_line_no) AS good,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM w GROUP BY 1, 2
)
SELECT c.file_name, c.fetched_at,
       c.file_name IN (SELECT file_name FROM logger_manifest) AS listed,
       c.lines, c.kept,
       CAST(coalesce(b.blank, 0) AS BIGINT) AS blank,
       CAST(coalesce(p.bad, 0) AS BIGINT) AS bad,
       CAST(coalesce(p.duplicate, 0) AS BIGINT) AS duplicate,
       CAST(coalesce(p.good, 0) AS BIGINT) AS good,
       CAST(coalesce(a.accepted, 0) AS BIGINT) AS accepted,
       p.first_ts, p.last_ts
FROM counts c
LEFT JOIN blanks b ON b.file_name = c.file_name AND b.fetched_at = c.fetched_at
LEFT JOIN per p ON p.file_name = c.file_name AND p.fetched_at = c.fetched_at
LEFT JOIN acc a ON a.file_name = c.file_name AND a.fetched_at = c.fetched_at
