WITH lines AS (FROM trip_csv_lines)
SELECT file_name,
       try_cast(fields[1] AS BIGINT) AS vendorid,
       try_cast(fields[2] AS TIMESTAMP) AS lpep_pickup_datetime,
       try_cast(fields[3] AS TIMESTAMP) AS lpep_dropoff_datetime,
       fields[4] AS store_and_fwd_flag,
       try_cast(fields[5] AS BIGINT) AS ratecodeid,
       try_cast(fields[6] AS BIGINT) AS pulocationid,
       try_cast(fields[7] AS BIGINT) AS dolocationid,
       try_cast(fields[8] AS BIGINT) AS passenger_count,
       try_cast(fields[9] AS DOUBLE) AS trip_distance,
       try_cast(fields[10] AS DOUBLE) AS fare_amount,
       try_cast(fields[11] AS DOUBLE) AS extra,
       try_cast(fields[12] AS DOUBLE) AS mta_tax,
       try_cast(fields[13] AS DOUBLE) AS tip_amount,
       try_cast(fields[14] AS DOUBLE) AS tolls_amount,
       try_cast(fields[15] AS DOUBLE) AS ehail_fee,
       try_cast(fields[16] AS DOUBLE) AS improvement_surcharge,
       try_cast(fields[17] AS DOUBLE) AS total_amount,
       try_cast(fields[18] AS BIGINT) AS payment_type,
       try_cast(fields[19] AS BIGINT) AS trip_type,
       try_cast(fields[20] AS DOUBLE) AS congestion_surcharge
FROM ($fields_of_lines)
WHERE len(fields) = 20
  AND list_bool_and(list_transform(fields, lambda field, place: CASE
          WHEN field IS NULL OR place = 4 THEN true
          WHEN place IN (2, 3)
              THEN field IS NOT DISTINCT FROM strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
          WHEN place IN (1, 5, 6, 7, 8, 18, 19)
              THEN regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL
          ELSE regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
      END))
