WITH waivers(target, waived) AS (VALUES
    ('type', ['condition']), ('cylinders', ['condition']), ('size', ['condition']), ('drive', ['condition']),
    ('title_status', ['condition']), ('transmission', ['condition', 'fuel']),
    ('make', ['model']), ('condition', ['model'])
)
SELECT row_id, target
FROM {{missing_features}} AS ads
JOIN waivers ON list_filter(gaps, lambda gap: NOT list_contains(waived, gap)) = [target]
