-- Size, regions, dates, span and minimum-size check of the panel.
SELECT count(*) AS rows, count(DISTINCT region) AS regions, count(DISTINCT date) AS dates,
       min(date) AS first_date, max(date) AS last_date, count(*) >= 1000 AS meets_minimum
FROM collect_panel
