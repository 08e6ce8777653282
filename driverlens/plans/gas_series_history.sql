-- The spans in which a month of a series showed one value: where it starts and ends, paired in order.
WITH lines AS (
    SELECT *, dense_rank() OVER (PARTITION BY site, gas ORDER BY landed_at) AS n,
        max(file) OVER (PARTITION BY site, gas, landed_at) AS newest_file,
        row_number() OVER (PARTITION BY site, gas, landed_at, file, year, month ORDER BY line_no DESC) AS r
    FROM parse_gas_lines
), landings AS (
    SELECT DISTINCT site, gas, n, landed_at FROM lines
), shown AS (
    SELECT site, gas, year, month, n, value FROM lines WHERE r = 1 AND file = newest_file
), edges AS (
    SELECT s.*, p.n IS NULL OR p.value IS DISTINCT FROM s.value AS starts, x.n IS NULL OR x.value IS DISTINCT FROM s.value AS ends
    FROM shown s
    LEFT JOIN shown p ON p.site = s.site AND p.gas = s.gas AND p.year = s.year AND p.month = s.month AND p.n = s.n - 1
    LEFT JOIN shown x ON x.site = s.site AND x.gas = s.gas AND x.year = s.year AND x.month = s.month AND x.n = s.n + 1
), first AS (
    SELECT *, row_number() OVER (PARTITION BY site, gas, year, month ORDER BY n) AS i FROM edges WHERE starts
), last AS (
    SELECT *, row_number() OVER (PARTITION BY site, gas, year, month ORDER BY n) AS i FROM edges WHERE ends
)
SELECT f.site, f.gas, f.year, f.month, f.value, a.landed_at AS valid_from, b.landed_at AS valid_to
FROM first f
JOIN last l ON l.site = f.site AND l.gas = f.gas AND l.year = f.year AND l.month = f.month AND l.i = f.i
JOIN landings a ON a.site = f.site AND a.gas = f.gas AND a.n = f.n
LEFT JOIN landings b ON b.site = f.site AND b.gas = f.gas AND b.n = l.n + 1
