-- Each part's replacement chain followed to its end, with loops and dangling targets marked.
WITH RECURSIVE r AS (
  SELECT O8_PART_NO AS part, regexp_extract(source_file, '(\d{8})', 1) AS tag, O8_REPLACEMENT_PART AS repl
  FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
latest AS (SELECT part, max(tag) AS tag FROM r GROUP BY part),
succ AS (SELECT r.part, min(r.repl) AS nxt FROM r JOIN latest l ON r.part = l.part AND r.tag = l.tag
         GROUP BY r.part HAVING min(r.repl) IS NOT NULL),
parts AS (SELECT DISTINCT part FROM r),
walk(start, cur, hops, path) AS (
  SELECT part, nxt, 1, [part] FROM succ
  UNION ALL
  SELECT w.start, s.nxt, w.hops + 1, list_append(w.path, w.cur)
  FROM walk w JOIN succ s ON s.part = w.cur
  WHERE NOT list_contains(w.path, w.cur)),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1)
SELECT start AS O8_PART_NO,
       CASE WHEN list_contains(path, cur) THEN NULL ELSE cur END AS final_part,
       CASE WHEN list_contains(path, cur) THEN NULL ELSE hops END::INTEGER AS hops,
       CASE WHEN list_contains(path, cur) THEN 'loop'
            WHEN cur IN (SELECT part FROM parts) THEN 'resolved' ELSE 'dangling' END AS status
FROM last
