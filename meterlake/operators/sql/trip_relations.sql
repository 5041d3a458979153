-- The trip relations as DuckDB SQL, from raw rows to the enriched fact:
-- staged, reconciled, cleaned, flagged, zones and fact.  A query's own SQL is
-- appended after these common table expressions.
staged AS (
    SELECT
        md5(concat_ws('-',
            coalesce(CAST(VendorID AS VARCHAR), ''),
            coalesce(CAST(tpep_pickup_datetime AS VARCHAR), ''),
            coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), ''),
            coalesce(CAST(PULocationID AS VARCHAR), ''),
            coalesce(CAST(DOLocationID AS VARCHAR), ''),
            coalesce(CAST(total_amount AS VARCHAR), ''))) AS trip_id,
        CAST(VendorID AS SMALLINT) AS vendor_id,
        tpep_pickup_datetime AS meter_on,
        tpep_dropoff_datetime AS meter_off,
        CAST(passenger_count AS SMALLINT) AS passenger_count,
        CAST(round(CAST(printf('%.30f', trip_distance) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS trip_distance,
        CAST(RatecodeID AS SMALLINT) AS rate_code_id,
        CAST(store_and_fwd_flag AS VARCHAR) AS stored_flag,
        CAST(PULocationID AS SMALLINT) AS meter_on_zone_id,
        CAST(DOLocationID AS SMALLINT) AS meter_off_zone_id,
        CAST(payment_type AS SMALLINT) AS payment_type,
        CAST(round(CAST(printf('%.30f', fare_amount) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS fare_amount,
        CAST(round(CAST(printf('%.30f', extra) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS extra_charges,
        CAST(round(CAST(printf('%.30f', mta_tax) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS tax_amount,
        CAST(round(CAST(printf('%.30f', tip_amount) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS tip_amount,
        CAST(round(CAST(printf('%.30f', tolls_amount) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS tolls_amount,
        CAST(round(CAST(printf('%.30f', improvement_surcharge) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS improvement_surcharge,
        CAST(round(CAST(printf('%.30f', congestion_surcharge) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS congestion_surcharge,
        CAST(round(CAST(printf('%.30f', Airport_fee) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS airport_fee,
        CAST(round(CAST(printf('%.30f', cbd_congestion_fee) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS cbd_congestion_fee,
        CAST(round(CAST(printf('%.30f', total_amount) AS DECIMAL(38,30)), 2) AS DECIMAL(8,2)) AS total_amount
    FROM yellow_trips
),
reconciled AS (
    SELECT *, total_amount - calculated_total_amount AS payment_discrepancy
    FROM (
        SELECT *, CAST(coalesce(fare_amount, 0) + coalesce(extra_charges, 0) + coalesce(tax_amount, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) + coalesce(cbd_congestion_fee, 0) AS DECIMAL(8,2)) AS calculated_total_amount
        FROM staged
    )
),
valid AS (
    SELECT * FROM reconciled
    WHERE meter_on < meter_off
      AND trip_distance > 0 AND trip_distance < 500
      AND datediff('second', meter_on, meter_off) > 0
      AND CAST(trip_distance * 100 AS BIGINT) * 36 < 100 * datediff('second', meter_on, meter_off)
),
cleaned AS (
    SELECT * EXCLUDE (copy_rank) FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY trip_distance DESC NULLS LAST, vendor_id DESC NULLS LAST, meter_on DESC NULLS LAST, meter_off DESC NULLS LAST, passenger_count DESC NULLS LAST, rate_code_id DESC NULLS LAST, stored_flag DESC NULLS LAST, meter_on_zone_id DESC NULLS LAST, meter_off_zone_id DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra_charges DESC NULLS LAST, tax_amount DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, congestion_surcharge DESC NULLS LAST, airport_fee DESC NULLS LAST, cbd_congestion_fee DESC NULLS LAST, total_amount DESC NULLS LAST, calculated_total_amount DESC NULLS LAST, payment_discrepancy DESC NULLS LAST) AS copy_rank
        FROM valid
    ) WHERE copy_rank = 1
),
reversal_groups AS (
    SELECT vendor_id, meter_on, meter_off, meter_on_zone_id, meter_off_zone_id,
           CAST(sum(fare_amount) AS DECIMAL(38,2)) AS fare_sum,
           CAST(sum(total_amount) AS DECIMAL(38,2)) AS total_sum
    FROM cleaned
    GROUP BY vendor_id, meter_on, meter_off, meter_on_zone_id, meter_off_zone_id
    HAVING count(fare_amount) = 2 AND sum(fare_amount) = 0
),
flagged AS (
    SELECT c.*,
        (coalesce(c.passenger_count = 0, false)
         OR c.trip_distance IS NULL OR coalesce(c.trip_distance <= 0, false)
         OR ((c.fare_amount IS NULL OR coalesce(c.fare_amount = 0, false))
             AND c.payment_type IS NOT NULL AND c.payment_type <> 3)) AS is_suspicious,
        g.vendor_id IS NOT NULL AS is_returned
    FROM cleaned c
    LEFT JOIN reversal_groups g
      ON c.vendor_id = g.vendor_id AND c.meter_on = g.meter_on AND c.meter_off = g.meter_off
     AND c.meter_on_zone_id = g.meter_on_zone_id AND c.meter_off_zone_id = g.meter_off_zone_id
),
zones AS (
    SELECT
        CAST(locationid AS SMALLINT) AS location_id,
        CASE WHEN locationid = 264 THEN 'Unknown' WHEN locationid = 265 THEN 'Outside of service area' ELSE borough END AS borough,
        CASE WHEN locationid = 264 THEN 'Unknown' WHEN locationid = 265 THEN 'Outside of service area' ELSE zone END AS zone,
        CASE WHEN locationid = 264 THEN 'Unknown' WHEN locationid = 265 THEN 'Outside of service area' ELSE service_zone END AS service_zone,
        CASE WHEN locationid = 264 THEN 'Zone unknown' WHEN locationid = 265 THEN 'Zone outside service area' ELSE 'Zone inside service area' END AS zone_status
    FROM taxi_zones
),
zone_labels AS (
    SELECT DISTINCT ON (location_id) * FROM zones
    WHERE location_id IS NOT NULL
    ORDER BY location_id, borough, zone, service_zone, zone_status
),
vendor_labels AS (SELECT id, min(description) AS description FROM meter_vendors GROUP BY id),
rate_labels AS (SELECT id, min(description) AS description FROM rate_codes GROUP BY id),
payment_labels AS (SELECT id, min(description) AS description FROM payment_types GROUP BY id),
flag_labels AS (SELECT flag, min(description) AS description FROM store_flags GROUP BY flag),
normalized AS (
    SELECT * REPLACE (CASE WHEN payment_type = 0 THEN CAST(99 AS SMALLINT) ELSE rate_code_id END AS rate_code_id),
           datediff('second', meter_on, meter_off) AS secs,
           CAST(trip_distance * 100 AS BIGINT) AS hundredths
    FROM flagged
),
fact AS (
    SELECT
        n.trip_id, n.vendor_id, coalesce(v.description, 'No match') AS vendor_name,
        n.meter_on, n.meter_off, n.meter_off - n.meter_on AS duration_time, n.trip_distance,
        CASE WHEN n.hundredths = 0 OR n.secs = 0 OR n.hundredths IS NULL OR n.secs IS NULL THEN NULL
             ELSE (CASE WHEN (n.hundredths < 0) <> (n.secs < 0) THEN -1 ELSE 1 END)
                  * ((2 * abs(n.hundredths) * 3600 + abs(n.secs)) // (2 * abs(n.secs))) / 100.0
        END AS average_speed,
        n.passenger_count,
        n.meter_on_zone_id,
        coalesce(pz.borough, 'No zone match') AS pickup_borough,
        coalesce(pz.zone, 'No zone match') AS pickup_zone,
        coalesce(pz.service_zone, 'No zone match') AS pickup_service_zone,
        coalesce(pz.zone_status, 'No zone match') AS pickup_zone_status,
        n.meter_off_zone_id,
        coalesce(dz.borough, 'No zone match') AS dropoff_borough,
        coalesce(dz.zone, 'No zone match') AS dropoff_zone,
        coalesce(dz.service_zone, 'No zone match') AS dropoff_service_zone,
        coalesce(dz.zone_status, 'No zone match') AS dropoff_zone_status,
        n.rate_code_id, coalesce(r.description, 'No match') AS rate_code_description,
        n.payment_type, coalesce(p.description, 'No match') AS payment_type_description,
        n.fare_amount, n.extra_charges, n.tax_amount, n.tip_amount, n.tolls_amount,
        n.improvement_surcharge, n.congestion_surcharge, n.airport_fee, n.cbd_congestion_fee,
        n.total_amount, n.calculated_total_amount, n.payment_discrepancy,
        n.is_suspicious, n.is_returned,
        n.stored_flag, coalesce(s.description, 'No match') AS stored_flag_description
    FROM normalized n
    LEFT JOIN vendor_labels v ON CAST(n.vendor_id AS BIGINT) = v.id
    LEFT JOIN rate_labels r ON CAST(n.rate_code_id AS BIGINT) = r.id
    LEFT JOIN payment_labels p ON CAST(n.payment_type AS BIGINT) = p.id
    LEFT JOIN flag_labels s ON n.stored_flag = s.flag
    LEFT JOIN zone_labels pz ON n.meter_on_zone_id = pz.location_id
    LEFT JOIN zone_labels dz ON n.meter_off_zone_id = dz.location_id
)
