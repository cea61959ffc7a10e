SELECT row_id, drive, transmission, cylinders, fuel FROM {{filled_categories}}
