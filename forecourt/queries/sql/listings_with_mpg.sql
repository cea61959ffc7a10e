SELECT row_id, make, model, year, count(mpg) AS ratings, min(mpg) AS min_mpg, avg(mpg) AS mean_mpg, max(mpg) AS max_mpg
FROM archived_ads
LEFT JOIN (SELECT DISTINCT make, model, year, config, mpg FROM fuel_ratings WHERE mpg > 0) USING (make, model, year)
GROUP BY row_id, make, model, year
