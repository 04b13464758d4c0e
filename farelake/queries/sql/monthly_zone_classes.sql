WITH trips AS (
    SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, pulocationid AS locationid, fare_amount
    FROM ($bronze_trips)
), counts AS (
    SELECT pickup_month, locationid, count(fare_amount) AS trip_count
    FROM (
        SELECT DISTINCT unnest((SELECT list(DISTINCT pickup_month) FROM trips)) AS pickup_month, locationid
        FROM zone_shapes
    )
    LEFT JOIN trips USING (pickup_month, locationid)
    GROUP BY ALL
), amounts AS (SELECT pickup_month AS series, trip_count AS amount FROM counts)
SELECT counts.*, class_no
FROM counts JOIN ($classes_of_amounts) ON series = pickup_month AND amount = trip_count
