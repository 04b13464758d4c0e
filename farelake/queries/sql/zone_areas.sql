-- The area on the web map of every shape with vertices, and the centre of that area, by the shoelace formula.
WITH shifted AS (
    SELECT *, min(x) OVER shape AS x0, min(y) OVER shape AS y0, x - x0 AS u, y - y0 AS v
    FROM ($reproject_zone_vertices)
    WINDOW shape AS (PARTITION BY shape_id)
), edges AS (
    SELECT *,
           coalesce(lead(u) OVER ring, first(u) OVER ring) AS u2,
           coalesce(lead(v) OVER ring, first(v) OVER ring) AS v2
    FROM shifted
    WINDOW ring AS (PARTITION BY shape_id, polygon_no, ring_no ORDER BY seq)
), rings AS (
    SELECT shape_id, x0, y0, sum(u * v2 - u2 * v) / 2 AS signed_area,
           sum((u + u2) * (u * v2 - u2 * v)) / 6 AS mu, sum((v + v2) * (u * v2 - u2 * v)) / 6 AS mv,
           sign(signed_area) * if(ring_no = 0, 1, -1) AS factor
    FROM edges
    GROUP BY shape_id, polygon_no, ring_no, x0, y0
)
SELECT shape_id, sum(factor * signed_area) AS area, x0 + sum(factor * mu) / area AS x, y0 + sum(factor * mv) / area AS y
FROM rings
GROUP BY shape_id, x0, y0
