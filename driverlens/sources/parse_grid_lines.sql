-- One row per readable monthly cell of each qualifying grid data row.
WITH tokens AS (
    SELECT *, regexp_extract_all(line, '\S+') AS tk FROM grid_lines
), rows AS (
    SELECT * FROM tokens
    WHERE len(tk) >= 14 AND regexp_full_match(tk[1], '[+-]?[0-9]+')
      AND TRY_CAST(tk[1] AS INTEGER) BETWEEN 1800 AND 2100
), cells AS (
    SELECT line_id, region, source, file, landed_at, line_no, CAST(tk[1] AS INTEGER) AS year,
           m AS month, tk[m + 1] AS cell
    FROM rows, range(1, 13) AS r(m)
)
SELECT line_id, region, source, file, landed_at, line_no, year, CAST(month AS INTEGER) AS month,
       CAST(cell AS INTEGER) * 0.01 AS temp_anomaly_C
FROM cells
WHERE regexp_full_match(cell, '[+-]?[0-9]+') AND abs(TRY_CAST(cell AS BIGINT)) < 999
