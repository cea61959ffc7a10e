WITH texts AS {{lower_case_texts}}, by_make AS (
    SELECT row_id, first(make ORDER BY make_pos, model_pos) AS named
    FROM texts JOIN vehicle_catalog ON contains(title, lower(make)) OR contains(short_body, lower(make) || ' ')
    GROUP BY row_id
), by_model AS (
    SELECT row_id, first(make ORDER BY make_pos, model_pos) AS implied
    FROM texts JOIN vehicle_catalog ON contains(title, lower(model)) OR contains(short_body, lower(model) || ' ')
    WHERE model NOT IN ('2', '3', '5', '6', '200', 'M')
    GROUP BY row_id
)
SELECT
    row_id,
    CASE
        WHEN regexp_matches(title, 'f[- ]?150') THEN 'Ford'
        WHEN contains(title, 'chevy') OR contains(body, 'chevy') THEN 'Chevrolet'
        WHEN named IS NOT NULL THEN named
        WHEN contains(title, 'ram') OR contains(body, 'ram') THEN 'Dodge'
        WHEN contains(title, 'mercedes') OR contains(body, 'mercedes') THEN 'Mercedes-Benz'
        WHEN contains(title, 'vw') OR contains(body, 'vw') THEN 'Volkswagen'
        ELSE implied
    END AS make
FROM texts LEFT JOIN by_make USING (row_id) LEFT JOIN by_model USING (row_id)
