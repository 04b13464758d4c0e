-- Snyder (1987), chapter 15, with the series (3-5) for the latitude.
WITH ellipsoid AS (
    SELECT 6378137 AS a, (2 - 1 / 298.257222101) / 298.257222101 AS e2, sqrt(e2) AS e,
           [radians(41 + 2 / 60), radians(40 + 40 / 60), radians(40 + 10 / 60)] AS latitudes
), parallels AS (
    SELECT *,
           [cos(p) / sqrt(1 - e2 * sin(p) ^ 2) FOR p IN latitudes] AS m,
           [tan(pi() / 4 - p / 2) / ((1 - e * sin(p)) / (1 + e * sin(p))) ^ (e / 2) FOR p IN latitudes] AS t
    FROM ellipsoid
), cone AS (
    SELECT e2, ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n, a * m[1] / (n * t[1] ^ n) AS af, af * t[3] ^ n AS rho0
    FROM parallels
), conformal AS (
    SELECT *, x * 1200 / 3937 - 300000 AS east, c.rho0 - y * 1200 / 3937 AS south,
           pi() / 2 - 2 * atan((sqrt(east ^ 2 + south ^ 2) / c.af) ^ (1 / c.n)) AS chi, c.e2 AS e2
    FROM (SELECT *, (SELECT cone FROM cone) AS c FROM zone_vertices)
)
SELECT shape_id, polygon_no, ring_no, seq,
       6378137 * (atan2(east, south) / c.n + radians(-74)) AS x,
       6378137 * ln(tan(pi() / 4 + (
           chi + (e2 / 2 + 5 * e2 ^ 2 / 24 + e2 ^ 3 / 12 + 13 * e2 ^ 4 / 360) * sin(2 * chi)
               + (7 * e2 ^ 2 / 48 + 29 * e2 ^ 3 / 240 + 811 * e2 ^ 4 / 11520) * sin(4 * chi)
               + (7 * e2 ^ 3 / 120 + 81 * e2 ^ 4 / 1120) * sin(6 * chi)
               + 4279 * e2 ^ 4 / 161280 * sin(8 * chi)
       ) / 2)) AS y
FROM conformal
