-- Age of the latest raw pickup at the run after the newest file.
SELECT latest_pickup, age_seconds,
    CASE WHEN age_seconds > 80 * 86400 THEN 'error' WHEN age_seconds > 40 * 86400 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT max(tpep_pickup_datetime) AS latest_pickup,
           datediff('second', max(tpep_pickup_datetime), CAST(max(file_month) + INTERVAL 1 MONTH AS TIMESTAMP)) AS age_seconds
    FROM yellow_trips
)
