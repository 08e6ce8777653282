-- Lines that start with an integer like a data row but do not qualify as one.
WITH tokens AS (
    SELECT *, regexp_extract_all(line, '\S+') AS tk FROM grid_lines
)
SELECT line_id, region, source, file, line_no, line,
       CASE WHEN len(tk) < 14 THEN 'too_few_tokens' ELSE 'year_out_of_range' END AS reason
FROM tokens
WHERE len(tk) > 0 AND regexp_full_match(tk[1], '[+-]?[0-9]+')
  AND NOT (len(tk) >= 14 AND coalesce(TRY_CAST(tk[1] AS INTEGER) BETWEEN 1800 AND 2100, false))
