SELECT vendorid, date_trunc('month', lpep_pickup_datetime)::DATE AS pickup_month,
       count(*) AS trip_count,
       count(*) FILTER (difference IS NULL) AS unknown_count,
       count(*) FILTER (difference <> 0) AS mismatch_count,
       coalesce(sum(difference::DECIMAL(18, 2)), 0)::DOUBLE AS net_difference
FROM ($reconcile_totals)
GROUP BY ALL
