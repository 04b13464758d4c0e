-- The nth refund of a trip cancels its nth charge.
WITH numbered AS (
    SELECT date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month, fare_amount, fare_amount < 0 AS is_refund,
           (vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, pulocationid, dolocationid, abs(fare_amount))
               AS trip,
           row_number() OVER (PARTITION BY trip, is_refund) AS nth
    FROM ($bronze_trips)
), paired AS (
    SELECT *, count(*) OVER (PARTITION BY trip, nth) = 2 AS has_partner FROM numbered
)
SELECT pickup_month, count(*) AS row_count,
       count(*) FILTER (is_refund AND has_partner) AS matched_refunds,
       count(*) FILTER (is_refund AND NOT has_partner) AS unmatched_refunds,
       round(fsum(if(is_refund AND NOT has_partner, -fare_amount, 0)), 2) AS unmatched_amount,
       count(*) FILTER (NOT is_refund AND NOT has_partner) AS net_trips
FROM paired
GROUP BY pickup_month
