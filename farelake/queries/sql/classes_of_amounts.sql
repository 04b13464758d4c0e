-- The natural class of each (series, amount) in a relation named amounts.
-- Every possible class is costed, and the best split is extended by one class at a time.
WITH counted AS (
    SELECT series, amount, count(*) AS n FROM amounts GROUP BY ALL
), running AS (
    SELECT *, row_number() OVER up AS place, count(*) OVER (PARTITION BY series) AS places,
           sum(n) OVER up AS w, sum(n * amount) OVER up AS s, sum(n * amount * amount) OVER up AS q
    FROM counted
    WINDOW up AS (PARTITION BY series ORDER BY amount)
), spans AS (
    SELECT a.series, a.place AS low, b.place AS high, a.places,
           (b.q - a.q + a.n * a.amount * a.amount) - (b.s - a.s + a.n * a.amount) ^ 2 / (b.w - a.w + a.n) AS cost
    FROM running AS a JOIN running AS b ON a.series = b.series AND a.place <= b.place
), two AS (
    SELECT a.series, a.low, a.cost + b.cost AS total, [a.high] AS cuts
    FROM spans AS a JOIN spans AS b ON a.series = b.series AND b.low = a.high + 1 AND b.high = b.places
    QUALIFY row_number() OVER (PARTITION BY a.series, a.low ORDER BY round(total, 7), a.high) = 1
), three AS (
    SELECT a.series, a.low, a.cost + b.total AS total, [a.high] || b.cuts AS cuts
    FROM spans AS a JOIN two AS b ON a.series = b.series AND b.low = a.high + 1
    QUALIFY row_number() OVER (PARTITION BY a.series, a.low ORDER BY round(a.cost + b.total, 7), a.high) = 1
), four AS (
    SELECT a.series, [a.high] || b.cuts AS cuts
    FROM spans AS a JOIN three AS b ON a.series = b.series AND b.low = a.high + 1 AND a.low = 1
    QUALIFY row_number() OVER (PARTITION BY a.series ORDER BY round(a.cost + b.total, 7), a.high) = 1
)
SELECT series, amount, n, coalesce(len([cut FOR cut IN cuts IF cut < place]), place - 1)::INT AS class_no
FROM running LEFT JOIN four USING (series)
