SELECT match_id, drop_no, file_name, sha256(doc) AS doc_sha256 FROM {{loaded_store}}
