-- Material snapshot files that landed after a file of a later snapshot had landed.
WITH f AS (SELECT source_file, regexp_extract(source_file, '(\d{8})', 1) AS snapshot_tag, max(file_modified) AS file_modified
           FROM material_snapshot GROUP BY 1, 2),
t AS (SELECT snapshot_tag, min(file_modified) AS tag_first FROM f GROUP BY 1),
a AS (SELECT snapshot_tag, min(tag_first) OVER (ORDER BY snapshot_tag DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_landed FROM t)
SELECT f.source_file, f.snapshot_tag, f.file_modified, a.next_landed AS later_snapshot_landed
FROM f JOIN a USING (snapshot_tag) WHERE f.file_modified > a.next_landed
