-- Each file name split at underscores and at dots.
SELECT file_id, name, string_split(name, '_') AS name_parts, string_split(name, '.') AS dot_parts,
       CASE WHEN len(dot_parts) > 1 THEN dot_parts[-1] END AS file_type
FROM landed_files
WHERE NOT is_dir
