SELECT airport_id, slot_start, slot_label, count(pickup_time_bin) AS trip_count,
       100 * trip_count / nullif(sum(trip_count) OVER (PARTITION BY airport_id), 0) AS share_pct,
       row_number() OVER (PARTITION BY airport_id ORDER BY trip_count DESC, slot_start)::INT AS share_rank,
       favg(price_per_km) AS avg_price_per_km, favg(duration_min) AS avg_duration_min,
       favg(average_speed_kph) AS avg_speed_kph, favg(distance_km) AS avg_distance_km,
       favg(total_amount) FILTER (NOT isnan(total_amount)) AS avg_total_amount
FROM (SELECT *, unnest([1, 132, 138])::BIGINT AS airport_id FROM ($day_slots))
LEFT JOIN ($airport_trips) ON pickup_time_bin = slot_start AND dropoff_id = airport_id
GROUP BY airport_id, slot_start, slot_label
