-- The newest file of every folder.
WITH folders AS (SELECT folder FROM landed_files UNION SELECT folder || '/' || name FROM landed_files WHERE is_dir),
newest AS (
    SELECT *
    FROM landed_files
    WHERE NOT is_dir
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY created_at DESC, name) = 1
)
SELECT folder, coalesce(name, '') AS latest_name, created_at FROM folders LEFT JOIN newest USING (folder)
