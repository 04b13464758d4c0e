SELECT state.upload_no, hour(lpep_pickup_datetime)::INT AS hour_of_day,
       count(*) AS trip_count, favg(fare_amount) AS avg_fare, fsum(fare_amount) AS total_revenue
FROM (SELECT DISTINCT upload_no FROM trip_uploads) AS state
JOIN ($merged_history) AS trip ON trip.arrival <= state.upload_no
GROUP BY ALL
