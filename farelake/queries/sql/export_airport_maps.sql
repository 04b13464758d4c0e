WITH positions AS (
    SELECT shape_id,
           (dense_rank() OVER (PARTITION BY shape_id ORDER BY v.polygon_no) - 1)::INT AS polygon_no,
           (dense_rank() OVER (PARTITION BY shape_id, v.polygon_no ORDER BY v.ring_no) - 1)::INT AS ring_no,
           (row_number() OVER (PARTITION BY shape_id, v.polygon_no, v.ring_no ORDER BY seq DESC) - 1)::INT AS position_no,
           degrees(x / 6378137) AS longitude, degrees(2 * atan(exp(y / 6378137)) - pi() / 2) AS latitude
    FROM ($reproject_zone_vertices) AS v
)
SELECT airport_id, pickup_id, shape_id, zone, pickup_amount, class_no, polygon_no, ring_no, position_no, longitude, latitude
FROM ($airport_pickup_layer) LEFT JOIN positions USING (shape_id)
