SELECT
    row_id,
    coalesce(
        (COLUMNS(* EXCLUDE (row_id)) - avg(COLUMNS(* EXCLUDE (row_id))) OVER ())
        / nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id))) OVER (), 0),
        0
    ) AS '\0'
FROM {{encode_labels}}
WHERE COLUMNS(*) IS NOT NULL
