-- The data lines of a relation named lines, each with the list of its CSV fields. An empty field is null.
SELECT *,
       list_transform(written, lambda field: nullif(
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')) AS fields
FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written FROM lines)
WHERE line_no <> 1 AND line_text <> '' AND array_to_string(written, ',') = line_text
