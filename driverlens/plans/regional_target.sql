-- One anomaly series per region: newest landing per source, primary preferred.
WITH newest AS (
    SELECT region, source, max(landed_at) AS landed_at FROM parse_grid_lines GROUP BY region, source
), rows AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.region, p.source, p.year, p.month ORDER BY p.line_no DESC) AS r
    FROM parse_grid_lines p JOIN newest n ON p.region = n.region AND p.source = n.source AND p.landed_at = n.landed_at
), chosen AS (
    SELECT region, CASE WHEN bool_or(source = 'primary') THEN 'primary' ELSE 'fallback' END AS source
    FROM rows GROUP BY region
)
SELECT r.region, r.year, r.month, make_date(r.year, r.month, 1) AS date, r.temp_anomaly_C, r.source
FROM rows r JOIN chosen c ON r.region = c.region AND r.source = c.source
WHERE r.r = 1
