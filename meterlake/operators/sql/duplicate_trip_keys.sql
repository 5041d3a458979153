-- Trip keys held by more than one valid raw row.
SELECT trip_id, count(*) AS copies, max(trip_distance) AS kept_distance,
       min(trip_distance) AS min_distance, count(DISTINCT trip_distance) AS distinct_distances
FROM valid
GROUP BY trip_id
HAVING count(*) >= 2
