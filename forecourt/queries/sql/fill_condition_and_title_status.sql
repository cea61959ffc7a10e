SELECT row_id, condition, title_status FROM {{filled_categories}}
