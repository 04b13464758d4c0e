-- Every complete row of the later uploads, with what the timestamp merge does to it.
WITH stored AS ($merged_history),
sent AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ($complete_uploads)),
compared AS (
    SELECT row_id,
           bool_or((a.vendorid, a.pulocationid, a.dolocationid)
                   IS NOT DISTINCT FROM (b.vendorid, b.pulocationid, b.dolocationid)) AS same_trip,
           bool_or(a.whole IS NOT DISTINCT FROM b.whole) AS same_row
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_id, upload_no))) AS whole FROM sent) AS a
    JOIN (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (upload_no, arrival))) AS whole FROM stored) AS b
        USING (lpep_pickup_datetime, lpep_dropoff_datetime)
    WHERE b.arrival < a.upload_no
    GROUP BY row_id
)
SELECT sent.* EXCLUDE (row_id),
       CASE WHEN same_row THEN 'resent' WHEN same_trip THEN 'correction'
            WHEN NOT same_trip THEN 'other_trip' ELSE 'inserted' END AS outcome
FROM sent LEFT JOIN compared USING (row_id)
