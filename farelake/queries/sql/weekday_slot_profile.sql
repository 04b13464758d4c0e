SELECT weekday, slot_start AS pickup_time_bin, count(pickup_datetime) AS trip_count,
       favg(price_per_km) AS avg_price_per_km, favg(duration_min) AS avg_duration_min,
       favg(average_speed_kph) AS avg_speed_kph, favg(distance_km) AS avg_distance_km,
       favg(total_amount) FILTER (NOT isnan(total_amount)) AS avg_total_amount
FROM (SELECT unnest(range(1, 8))::INT AS weekday, slot_start FROM ($day_slots))
LEFT JOIN ($plausible_trips) AS trip ON isodow(pickup_datetime) = weekday AND trip.pickup_time_bin = slot_start
GROUP BY weekday, slot_start
