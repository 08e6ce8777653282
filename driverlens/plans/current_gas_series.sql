-- Per site and gas, the months of the newest landing; the last line wins for a repeated month.
WITH newest AS (
    SELECT site, gas, max(landed_at) AS landed_at FROM parse_gas_lines GROUP BY site, gas
), rows AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.site, p.gas, p.year, p.month ORDER BY p.line_no DESC) AS r
    FROM parse_gas_lines p JOIN newest n ON p.site = n.site AND p.gas = n.gas AND p.landed_at = n.landed_at
)
SELECT site, gas, year, month, make_date(year, month, 1) AS date, value, landed_at FROM rows WHERE r = 1
