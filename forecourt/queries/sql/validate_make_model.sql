SELECT row_id, makes.make AS matched_make, models.model AS matched_model, pairs.make, pairs.model
FROM {{match_make}} AS makes
JOIN {{match_model}} AS models USING (row_id)
LEFT JOIN (
    SELECT DISTINCT make, model FROM vehicle_catalog WHERE model NOT IN ('2', '3', '5', '6', '200', 'M')
) AS pairs ON pairs.make = makes.make AND pairs.model = models.model
