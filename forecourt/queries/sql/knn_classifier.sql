WITH cases AS (
    SELECT row_id, label, position
    FROM (
        SELECT
            row_id,
            [size, drive, transmission, fuel, model, make, cylinders, title_status, year, condition] AS position
        FROM {{standardize}}
    )
    JOIN (SELECT row_id, type AS label FROM archived_ads) USING (row_id)
), neighbors AS (
    SELECT
        own.row_id,
        own.label,
        unnest(min_by(
            other.label, (round(list_distance(own.position, other.position) ** 2, 9), other.row_id), 3
        )) AS vote
    FROM cases AS own, cases AS other
    GROUP BY own.row_id, own.label
)
SELECT row_id, label, first(vote ORDER BY votes DESC, vote) AS predicted
FROM (SELECT row_id, label, vote, count(*) AS votes FROM neighbors GROUP BY ALL)
GROUP BY row_id, label
