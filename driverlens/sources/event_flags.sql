-- Every month 1850-01..2025-12 with the number of volcanic events covering it.
WITH months AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '1850-01-01', DATE '2025-12-02', INTERVAL 1 MONTH) AS t(d)
), counts AS (
    SELECT m.date, count(e.event_id) AS events
    FROM months m LEFT JOIN eruption_calendar e
      ON m.date >= date_trunc('month', e.start_month)
     AND m.date < date_trunc('month', e.start_month) + to_months(e.months)
    GROUP BY m.date
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(events AS INTEGER) AS events,
       CASE WHEN events > 0 THEN 1 ELSE 0 END AS volcanic_flag,
       CASE WHEN events > 0 THEN 0.15 ELSE 0.08 END AS aerosol_AOD
FROM counts
