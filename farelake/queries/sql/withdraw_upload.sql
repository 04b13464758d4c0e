WITH remaining AS (FROM trip_uploads WHERE upload_no > (SELECT min(upload_no) FROM trip_uploads))
FROM (
    WITH trip_uploads AS (FROM remaining)
    FROM ($incremental_load)
)
