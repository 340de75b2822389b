-- Distinct 58-column material rows over all snapshots.
SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM material_snapshot
