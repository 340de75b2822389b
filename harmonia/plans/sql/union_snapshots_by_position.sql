-- Every material row's 58 business columns, duplicates kept.
SELECT * EXCLUDE (source_file, file_modified) FROM material_snapshot
