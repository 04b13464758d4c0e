WITH totals AS (
    SELECT date_trunc('month', pickup_date)::DATE AS pickup_month,
           count(*) AS row_count, round(fsum(fare_amount), 2) AS total_revenue
    FROM ($incremental_load)
    GROUP BY ALL
), touched AS (
    SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, max(upload_no) AS last_upload_no
    FROM ($merged_history)
    GROUP BY ALL
)
FROM totals JOIN touched USING (pickup_month)
