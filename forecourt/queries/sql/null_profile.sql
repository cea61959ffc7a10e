WITH present AS (
    SELECT count(COLUMNS(*)), count(*) AS total_rows
    FROM (SELECT * REPLACE (if(isnan(odometer), NULL, odometer) AS odometer) FROM archived_ads)
)
SELECT column_name, total_rows - filled AS null_count, total_rows
FROM (UNPIVOT present ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE filled)
