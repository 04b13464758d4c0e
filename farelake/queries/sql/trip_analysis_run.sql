SELECT 'hourly_revenue' AS report, count(*) AS row_count FROM ($hourly_revenue)
UNION ALL SELECT 'busiest_hours', count(*) FROM ($busiest_hours)
UNION ALL SELECT 'price_per_mile_by_hour', count(*) FROM ($price_per_mile_by_hour)
UNION ALL SELECT 'top_zones_by_revenue', count(*) FROM ($top_zones_by_revenue)
UNION ALL SELECT 'top_zones_by_revenue_silver', count(*) FROM ($top_zones_by_revenue_silver)
UNION ALL SELECT 'top_pickup_ids_by_revenue', count(*) FROM ($top_pickup_ids_by_revenue)
UNION ALL SELECT 'distance_outliers', count(*) FROM ($distance_outliers)
UNION ALL SELECT 'airport_trips', count(*) FROM ($airport_trips)
UNION ALL SELECT 'airport_trip_statistics', count(*) FROM ($airport_trip_statistics)
UNION ALL SELECT 'airport_slot_shares', count(*) FROM ($airport_slot_shares)
UNION ALL SELECT 'airport_slot_averages', count(*) FROM ($airport_slot_averages)
UNION ALL SELECT 'top_pickups_per_airport', count(*) FROM ($top_pickups_per_airport)
UNION ALL SELECT 'zone_overview_layer', count(*) FROM ($zone_overview_layer)
UNION ALL SELECT 'airport_pickup_layer', count(*) FROM ($airport_pickup_layer)
