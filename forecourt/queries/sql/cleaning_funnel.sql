SELECT
    raw_ads.state,
    count(*) AS ads,
    count(*) - count(firsts.row_id) AS reposts,
    count(firsts.row_id) - count(kept.row_id) AS no_year,
    count(kept.row_id) AS cleaned,
    count(kept.make) AS with_vehicle,
    count(
        kept.make || kept.type || kept.size || kept.drive || kept.transmission || kept.fuel
        || kept.cylinders || kept.title_status || kept.condition
    ) AS complete
FROM raw_ads
LEFT JOIN {{dedup_keep_first}} AS firsts ON firsts.row_id = raw_ads.row_id
LEFT JOIN {{clean_listings}} AS kept ON kept.row_id = raw_ads.row_id
GROUP BY raw_ads.state
