-- Columns of different tables with values in common: every pair of columns is joined on its values.
WITH cells AS (
SELECT 'material_snapshot' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (file_modified)) AS VARCHAR) FROM material_snapshot) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'vendor_extract' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM vendor_extract) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'control_objects' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM control_objects) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'feed_config' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (trigger_time)) AS VARCHAR) FROM feed_config) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'fx_rate_feed' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(* EXCLUDE (file_modified)) AS VARCHAR) FROM fx_rate_feed) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'customer_sheet' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customer_sheet) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'demand_forecast' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM demand_forecast) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'pos_transactions' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM pos_transactions) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'product_hierarchy' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM product_hierarchy) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'site_master' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM site_master) ON COLUMNS(*) INTO NAME c VALUE v)
UNION ALL
SELECT 'fx_rate_type' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fx_rate_type) ON COLUMNS(*) INTO NAME c VALUE v)
),
s AS (SELECT DISTINCT t, c, regexp_replace(v, '^[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS v FROM cells),
n AS (SELECT DISTINCT t, c, CASE WHEN regexp_matches(v, '^[0-9]+$') THEN coalesce(nullif(ltrim(v, '0'), ''), '0') ELSE v END AS v FROM s WHERE v <> ''),
k AS (SELECT t, c, count(*) AS values FROM n GROUP BY ALL)
SELECT a.t AS table_name, a.c AS column_name, b.t AS other_table, b.c AS other_column, any_value(k.values) AS column_values,
       count(*) AS shared_values, count(*) / any_value(k.values) AS share
FROM n a JOIN n b ON a.v = b.v AND a.t <> b.t JOIN k ON a.t = k.t AND a.c = k.c GROUP BY a.t, a.c, b.t, b.c
