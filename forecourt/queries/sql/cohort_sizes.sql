WITH ads AS {{missing_features}}, members AS {{imputation_cohorts}}, sizes AS (
    SELECT
        target,
        (SELECT count(*) FROM ads WHERE list_contains(gaps, target)) AS missing,
        (SELECT count(*) FROM members WHERE members.target = targets.target) AS cohort,
        (SELECT count(*) FROM ads WHERE gaps IN ([target], [target, 'condition'])) AS only_gap
    FROM unnest([
        'type', 'cylinders', 'size', 'drive', 'transmission', 'fuel', 'title_status', 'make', 'condition'
    ]) AS targets(target)
)
SELECT
    target,
    missing,
    cohort,
    CASE WHEN target IN ('transmission', 'fuel') THEN only_gap ELSE cohort END AS cohort_corrected
FROM sizes
