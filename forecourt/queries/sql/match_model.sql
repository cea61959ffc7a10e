WITH texts AS {{lower_case_texts}}, chosen AS (
    SELECT *, list_position([
        contains(title, 'chevy'), contains(short_body, 'chevy'),
        contains(title, 'crv'), contains(short_body, 'crv'),
        contains(title, 'mercedes'), contains(short_body, 'mercedes')
    ], true) AS rewrite
    FROM texts
), rewritten AS (
    SELECT
        row_id,
        CASE rewrite
            WHEN 1 THEN replace(title, 'chevy', 'chevrolet')
            WHEN 3 THEN replace(title, 'crv', 'cr-v')
            WHEN 5 THEN replace(title, 'mercedes', 'mercedes-benz')
            ELSE title
        END AS title,
        CASE rewrite
            WHEN 2 THEN replace(short_body, 'chevy', 'chevrolet')
            WHEN 4 THEN replace(short_body, 'crv', 'cr-v')
            WHEN 6 THEN replace(short_body, 'mercedes', 'mercedes-benz')
            ELSE short_body
        END AS body
    FROM chosen
), from_catalog AS (
    SELECT row_id, first(model ORDER BY make_pos, model_pos) AS listed
    FROM rewritten JOIN vehicle_catalog ON CASE
        WHEN contains(title, lower(make)) THEN contains(title, lower(model))
        ELSE contains(body, lower(make)) AND contains(body, lower(model) || ' ') AND length(body) < 500
    END
    WHERE model NOT IN ('2', '3', '5', '6', '200', 'M')
    GROUP BY row_id
)
SELECT
    row_id,
    CASE
        WHEN regexp_matches(title, 'f[- ]?150') THEN 'F150'
        WHEN regexp_matches(title, 'f[- ]250|f250,') THEN 'F250'
        WHEN contains(title, 'silverado') THEN 'Silverado'
        ELSE coalesce(list_min(regexp_extract_all(title || '/' || body, 'mazda ?([2356])', 1)), listed)
    END AS model
FROM texts LEFT JOIN from_catalog USING (row_id)
