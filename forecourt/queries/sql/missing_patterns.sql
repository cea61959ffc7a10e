SELECT
    coalesce(array_to_string(names, ','), '') AS pattern,
    len(names)::INTEGER AS gaps,
    count(*) AS ads,
    count(*) / (SELECT count(*) FROM archived_ads) AS share,
    list_filter(names, lambda gap: gap <> 'condition') IN (['type'], ['size'], ['drive'], ['cylinders']) AS imputable
FROM {{missing_features}} AS ads(row_id, names)
GROUP BY names
