SELECT lpep_pickup_datetime, lpep_dropoff_datetime,
       count(*) AS row_count, count(DISTINCT whole) AS distinct_rows, count(DISTINCT arrival) AS source_count
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (upload_no, arrival))) AS whole FROM ($complete_history))
GROUP BY ALL
HAVING count(*) > 1
