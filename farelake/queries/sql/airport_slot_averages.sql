SELECT slot_start, slot_label,
       favg(price_per_km) AS avg_price_per_km, favg(duration_min) AS avg_duration_min,
       favg(average_speed_kph) AS avg_speed_kph, favg(distance_km) AS avg_distance_km,
       favg(total_amount) FILTER (NOT isnan(total_amount)) AS avg_total_amount
FROM ($day_slots) LEFT JOIN ($airport_trips) ON pickup_time_bin = slot_start
GROUP BY ALL
