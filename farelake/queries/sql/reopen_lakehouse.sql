SELECT object_name, date_trunc('month', moment)::DATE AS pickup_month,
       count(*) AS row_count, round(fsum(fare_amount), 2) AS fare_total
FROM (
    SELECT unnest(['bronze_table', 'silver_view']) AS object_name, lpep_pickup_datetime AS moment, fare_amount
    FROM ($merge_bronze_trips)
    UNION ALL SELECT 'silver_table', lpep_pickup_datetime, fare_amount FROM ($bronze_trips)
    UNION ALL SELECT 'gold_table', pickup_date, fare_amount FROM ($gold_trips)
    UNION ALL SELECT 'gold_view', pickup_date, fare_amount FROM ($incremental_load)
)
GROUP BY ALL
