SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
