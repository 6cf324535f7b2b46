-- The final budgets in the finance library.
SELECT file_id, folder, name, created_at, coalesce(octet_length(content), 0) AS length
FROM landed_files
WHERE NOT is_dir AND folder = 'library/Finance'
  AND regexp_matches(name, '^[Bb][Uu][Dd][Gg][Ee][Tt]') AND regexp_matches(name, '[Ff][Ii][Nn][Aa][Ll]')
