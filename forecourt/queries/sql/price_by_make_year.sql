SELECT make, year, count(*) AS ads, count(price) AS priced_ads, avg(price) AS mean_price
FROM {{clean_listings}}
GROUP BY make, year
