-- Each landed gas file: line counts by kind, parsed span, and whether it is the current landing.
WITH lines AS (
    SELECT DISTINCT ON (line_id) * FROM gas_lines ORDER BY line_id
), kinds AS (
    SELECT l.*, regexp_extract_all(l.line, '\S+') AS tk FROM lines l
), per AS (
    SELECT k.file, k.landed_at, any_value(k.site) AS site, any_value(k.gas) AS gas,
           count(*) AS lines,
           count(*) FILTER (WHERE len(k.tk) > 0 AND starts_with(k.tk[1], '#')) AS comment_lines,
           count(*) FILTER (WHERE len(k.tk) = 0) AS blank_lines
    FROM kinds k GROUP BY k.file, k.landed_at
), parsed AS (
    SELECT file, landed_at, count(*) AS data_rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
           min(make_date(year, month, 1)) AS first_date, max(make_date(year, month, 1)) AS last_date
    FROM parse_gas_lines GROUP BY file, landed_at
), rejected AS (
    SELECT q.file, l.landed_at, count(*) AS rejected
    FROM quarantine_gas_lines q JOIN lines l USING (line_id) GROUP BY q.file, l.landed_at
), current AS (
    SELECT DISTINCT site, gas, landed_at FROM current_gas_series
)
SELECT p.file, p.landed_at, p.site, p.gas, p.lines, p.comment_lines, p.blank_lines,
       coalesce(d.data_rows, 0) AS data_rows, coalesce(r.rejected, 0) AS rejected,
       coalesce(d.null_values, 0) AS null_values, d.first_date, d.last_date,
       c.landed_at IS NOT NULL AND coalesce(d.data_rows, 0) > 0 AS is_current
FROM per p
LEFT JOIN parsed d ON p.file = d.file AND p.landed_at = d.landed_at
LEFT JOIN rejected r ON p.file = r.file AND p.landed_at = r.landed_at
LEFT JOIN current c ON p.site = c.site AND p.gas = c.gas AND p.landed_at = c.landed_at
