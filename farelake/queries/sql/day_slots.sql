-- The eight slots of the day.
SELECT first_hour::INT AS slot_start, format('[{}, {})', first_hour, first_hour + 3) AS slot_label
FROM range(0, 24, 3) AS hours(first_hour)
