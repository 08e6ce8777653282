-- One irradiance value per listed month; NaN is missing, revised listings averaged.
-- (NaN is matched through its text form: isnan misses the NaN encoding these files use.)
SELECT year, month, make_date(year, month, 1) AS date,
       avg(CASE WHEN CAST(solar_W_m2 AS VARCHAR) = 'nan' THEN NULL ELSE solar_W_m2 END) AS solar_W_m2
FROM solar_monthly WHERE month BETWEEN 1 AND 12
GROUP BY year, month
