WITH counts AS (
    SELECT upload_no, received, received - count(outcome) AS incomplete,
           count(*) FILTER (outcome = 'inserted') AS inserted,
           count(*) FILTER (outcome = 'resent') AS resent,
           count(*) FILTER (outcome IN ('correction', 'other_trip')) AS conflicting
    FROM (SELECT upload_no, count(*) AS received FROM trip_uploads GROUP BY ALL)
    LEFT JOIN ($upload_outcomes) USING (upload_no)
    GROUP BY upload_no, received
)
SELECT *, ((SELECT count(*) FROM ($bronze_trips)) + sum(inserted) OVER (ORDER BY upload_no))::BIGINT AS bronze_rows
FROM counts
