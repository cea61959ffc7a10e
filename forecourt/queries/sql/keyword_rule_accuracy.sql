SELECT
    column_name,
    guess,
    count(*) AS ads,
    count(*) FILTER (lower(given) = guess) AS correct,
    correct / ads AS accuracy
FROM {{category_guesses}} AS guesses
SEMI JOIN {{dedup_keep_first}} AS firsts USING (row_id)
WHERE given <> '' AND guess IS NOT NULL
GROUP BY column_name, guess
