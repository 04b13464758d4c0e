WITH texts AS (
    SELECT 'first' AS source, COLUMNS(*)::VARCHAR FROM trips_raw
    UNION ALL
    SELECT 'upload_' || upload_no, COLUMNS(* EXCLUDE (upload_no))::VARCHAR FROM trip_uploads
), cells AS (
    SELECT source, column_name,
           CASE WHEN column_name = 'store_and_fwd_flag' THEN cell
                WHEN cell = '-0.0' THEN '0.0' WHEN cell NOT LIKE '%nan' THEN cell END AS present
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source))))
)
SELECT source, column_name, count(*) AS row_count, count(*) - count(present) AS missing_count,
       count(DISTINCT present) AS distinct_count
FROM cells
GROUP BY ALL
