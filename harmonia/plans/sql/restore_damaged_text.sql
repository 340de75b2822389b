-- Damaged material values and what sound values of the same part, plant and column restore them to.
WITH cells AS (UNPIVOT (SELECT O8_PART_NO AS part, PLANT_CODE AS plant, * EXCLUDE (source_file, file_modified)
                        FROM material_snapshot WHERE O8_PART_NO IS NOT NULL)
               ON COLUMNS(* EXCLUDE (part, plant)) INTO NAME column_name VALUE value),
damaged AS (SELECT part, plant, column_name, value, count(*) AS cells FROM cells WHERE contains(value, '?') GROUP BY ALL),
sound AS (SELECT DISTINCT part, plant, column_name, value FROM cells WHERE NOT contains(value, '?')),
found AS (SELECT d.part, d.plant, d.column_name, d.value, count(*) AS candidates, min(s.value) AS restored
          FROM damaged d JOIN sound s ON d.part = s.part AND d.plant IS NOT DISTINCT FROM s.plant
               AND d.column_name = s.column_name AND length(d.value) = length(s.value)
               AND len(list_filter(range(1, length(d.value) + 1), lambda i: d.value[i] <> '?' AND d.value[i] <> s.value[i])) = 0
          GROUP BY ALL)
SELECT d.part AS O8_PART_NO, d.plant AS PLANT_CODE, d.column_name, d.value AS damaged_value, d.cells,
       coalesce(f.candidates, 0) AS candidates, CASE WHEN f.candidates = 1 THEN f.restored END AS restored_value
FROM damaged d LEFT JOIN found f ON d.part = f.part AND d.plant IS NOT DISTINCT FROM f.plant
     AND d.column_name = f.column_name AND d.value = f.value
