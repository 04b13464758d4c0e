SELECT hour_of_day, count(*) AS trip_count, row_number() OVER (ORDER BY count(*) DESC, hour_of_day)::INT AS busy_rank
FROM ($gold_trips)
GROUP BY hour_of_day
