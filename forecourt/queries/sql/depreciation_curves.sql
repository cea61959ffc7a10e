WITH medians AS (
    SELECT make, model, (year(date) - year)::INTEGER AS age, count(*) AS ads, median(price::DOUBLE) AS median_price
    FROM archived_ads
    WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL AND date IS NOT NULL AND price > 0
    GROUP BY ALL
), lines AS (
    SELECT make, model, regr_slope(ln(median_price), age) AS slope, regr_intercept(ln(median_price), age) AS intercept
    FROM (SELECT *, unnest(range(ads)) FROM medians)
    GROUP BY ALL
    HAVING min(age) < max(age)
)
SELECT medians.*, exp(intercept + slope * age) AS fitted_price, exp(slope) AS yearly_retention
FROM medians LEFT JOIN lines USING (make, model)
