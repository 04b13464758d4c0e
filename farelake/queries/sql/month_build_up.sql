SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, upload_no, count(*) AS inserted,
       100 * sum(inserted) OVER (PARTITION BY pickup_month ORDER BY upload_no NULLS FIRST)
           / sum(inserted) OVER (PARTITION BY pickup_month) AS known_pct
FROM ($merged_history)
GROUP BY pickup_month, upload_no
