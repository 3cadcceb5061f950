SELECT file_id, left(file_name, -4) AS doc_name,
       regexp_replace(try(decode(file_bytes)), '\r\n?', chr(10), 'g') AS body, length(body) AS n_chars
FROM inbox_files WHERE ends_with(file_name, '.txt')
