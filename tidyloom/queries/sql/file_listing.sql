SELECT folder, lower(regexp_extract(ltrim(file_name, '.'), '\.([^.]*)$', 1)) AS extension,
       count(*) AS n_files, max(modified_at) AS last_modified_at
FROM inbox_files GROUP BY ALL
