SELECT
    (3 - grouping(state) - grouping(make) - grouping(year))::INTEGER AS depth,
    state,
    make,
    year,
    count(*) AS ads,
    median(price::DOUBLE) FILTER (price > 0) AS median_price,
    avg(repaired.odometer) AS mean_odometer
FROM archived_ads JOIN {{impute_odometer}} AS repaired USING (row_id)
GROUP BY ROLLUP (state, make, year)
HAVING count(*) > 0
