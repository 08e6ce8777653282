-- The earliest ceil(0.7 n) distinct dates are train.
WITH d AS (SELECT date, row_number() OVER (ORDER BY date) AS pos, count(*) OVER () AS n
           FROM (SELECT DISTINCT date FROM engineer_features))
SELECT f.year, f.month, f.region, f.date,
       CASE WHEN d.pos <= (d.n * 70 + 99) // 100 THEN 'train' ELSE 'test' END AS split
FROM engineer_features f JOIN d USING (date)
