-- Material rows of the files whose names contain the tag 20260313.
SELECT * FROM material_snapshot WHERE contains(source_file, '20260313')
