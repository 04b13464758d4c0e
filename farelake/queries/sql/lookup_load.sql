SELECT unnest(['bronze', 'silver', 'gold']) AS layer, *
FROM zone_lookup
