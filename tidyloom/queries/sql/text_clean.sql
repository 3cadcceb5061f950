SELECT doc_id, regexp_replace(body, '[^\x{4e00}-\x{9fa5}a-zA-Z]', ' ', 'g') AS clean_text FROM text_docs
