SELECT airport_id, pickup_id, shape_id, zone, borough, coalesce(pickup_amount, 0) AS pickup_amount
FROM (SELECT unnest([1, 132, 138])::BIGINT AS airport_id, locationid AS pickup_id, * FROM zone_shapes)
FULL JOIN ($airport_pickup_counts) USING (airport_id, pickup_id)
