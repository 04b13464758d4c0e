SELECT CASE WHEN hour_of_day < 7 THEN '[0, 7)' WHEN hour_of_day < 10 THEN '[7, 10)'
            WHEN hour_of_day < 15 THEN '[10, 15)' WHEN hour_of_day < 19 THEN '[15, 19)' ELSE '[19, 24)' END AS daypart,
       count(*) AS trip_count,
       favg(price_per_km) AS avg_price_per_km, favg(duration_min) AS avg_duration_min,
       favg(average_speed_kph) AS avg_speed_kph, favg(distance_km) AS avg_distance_km,
       favg(total_amount) FILTER (NOT isnan(total_amount)) AS avg_total_amount
FROM ($airport_trips)
GROUP BY ALL
