SELECT slot_start, slot_label, count(pickup_time_bin) AS trip_count,
       100 * trip_count / nullif(sum(trip_count) OVER (), 0) AS share_pct,
       row_number() OVER (ORDER BY trip_count DESC, slot_start)::INT AS share_rank
FROM ($day_slots) LEFT JOIN ($airport_trips) ON pickup_time_bin = slot_start
GROUP BY slot_start, slot_label
