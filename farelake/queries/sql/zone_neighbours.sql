-- Pairs the parallel edges, keeps those on one line, and counts each stretch of their overlaps once.
WITH ends AS (
    SELECT locationid, [x, y] AS here, lead([x, y]) OVER (PARTITION BY shape_id, polygon_no, ring_no ORDER BY seq) AS there
    FROM zone_border_vertices JOIN zone_shapes USING (shape_id)
), edges AS (
    SELECT locationid, least(here, there) AS p, greatest(here, there) AS q, q[1] - p[1] AS dx, q[2] - p[2] AS dy, dy / dx AS slope
    FROM ends WHERE here != there
), common AS (
    SELECT a.locationid, b.locationid AS neighbour_id, greatest(a.p, b.p) AS p, least(a.q, b.q) AS q
    FROM edges AS a JOIN edges AS b ON a.slope = b.slope AND a.locationid != b.locationid
    WHERE a.dx * (b.p[2] - a.p[2]) = a.dy * (b.p[1] - a.p[1]) AND greatest(a.p, b.p) < least(a.q, b.q)
), cuts AS (
    SELECT DISTINCT locationid, neighbour_id, p, q, cut
    FROM common JOIN (SELECT DISTINCT locationid, neighbour_id, unnest([p, q]) AS cut FROM common) USING (locationid, neighbour_id)
    WHERE (q[1] - p[1]) * (cut[2] - p[2]) = (q[2] - p[2]) * (cut[1] - p[1]) AND cut >= p AND cut <= q
), pieces AS (
    SELECT DISTINCT locationid, neighbour_id, cut, lead(cut) OVER (PARTITION BY locationid, neighbour_id, p, q ORDER BY cut) AS next
    FROM cuts
)
SELECT locationid, neighbour_id, fsum(sqrt((next[1] - cut[1]) ^ 2 + (next[2] - cut[2]) ^ 2)) * 1200 / 3937 AS border_m
FROM pieces
GROUP BY ALL
