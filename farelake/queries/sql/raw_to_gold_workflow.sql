WITH merged AS ($merge_bronze_trips)
SELECT unnest(['bronze_lookup', 'silver_lookup', 'gold_lookup']) AS table_name,
       count(*) AS row_count, NULL::DOUBLE AS fare_total
FROM zone_lookup
UNION ALL
SELECT 'stage_trips', count(*), round(fsum(fare_amount), 2)
FROM ($complete_uploads)
WHERE upload_no = (SELECT max(upload_no) FROM trip_uploads)
UNION ALL
SELECT unnest(['bronze_trips', 'silver_trips']), count(*), round(fsum(fare_amount), 2) FROM merged
UNION ALL
SELECT 'gold_trips', count(*), round(fsum(fare_amount), 2) FROM ($incremental_load)
UNION ALL
SELECT 'gold_hourly_revenue', count(DISTINCT hour(lpep_pickup_datetime)), round(fsum(fare_amount), 2) FROM merged
