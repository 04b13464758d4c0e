SELECT dolocationid AS airport_id,
       row_number() OVER (PARTITION BY dolocationid ORDER BY count(*) DESC, pulocationid)::INT AS pickup_rank,
       pulocationid AS pickup_id, count(*) AS pickup_amount
FROM ($measured_uploads)
WHERE pulocationid IS NOT NULL AND dolocationid IN (1, 132, 138)
  AND duration_min >= 5 AND fare_amount >= 5 AND distance_km < 150
GROUP BY dolocationid, pulocationid
QUALIFY pickup_rank <= 20
