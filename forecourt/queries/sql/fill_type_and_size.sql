SELECT row_id, type, size FROM {{filled_categories}}
