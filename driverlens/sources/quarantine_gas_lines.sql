-- Non-blank, non-comment gas lines the parser rejects, with the first failing check.
WITH lines AS (
    SELECT DISTINCT ON (line_id) * FROM gas_lines ORDER BY line_id
), tokens AS (
    SELECT *, regexp_extract_all(line, '\S+') AS tk FROM lines
), judged AS (
    SELECT *,
        CASE
            WHEN len(tk) < 4 THEN 'too_few_tokens'
            WHEN NOT regexp_full_match(tk[1], '[+-]?[0-9]+')
              OR NOT regexp_full_match(tk[2], '[+-]?[0-9]+')
              OR TRY_CAST(tk[1] AS INTEGER) IS NULL
              OR NOT (TRY_CAST(tk[2] AS INTEGER) BETWEEN 1 AND 12) THEN 'bad_period'
            WHEN NOT (regexp_full_match(tk[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR lower(tk[4]) = 'nan') THEN 'bad_value'
        END AS reason
    FROM tokens
    WHERE len(tk) > 0 AND NOT starts_with(tk[1], '#')
)
SELECT line_id, site, gas, file, line_no, line, reason FROM judged WHERE reason IS NOT NULL
