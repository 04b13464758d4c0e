SELECT airport_id,
       row_number() OVER (
           PARTITION BY airport_id ORDER BY pickup_amount DESC, pickup_id, zone NULLS LAST
       )::INT AS pickup_rank,
       pickup_id, zone AS pickup_zone, pickup_amount
FROM ($airport_pickup_counts) LEFT JOIN (SELECT DISTINCT locationid, zone FROM zone_shapes) ON locationid = pickup_id
QUALIFY pickup_rank <= 20
