-- Least-squares warming trend per region.
SELECT region, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(months_since_1960) > 0 THEN regr_slope(temp_anomaly_C, months_since_1960) * 120 END AS slope_per_decade,
       CASE WHEN count(*) >= 2 AND var_pop(months_since_1960) > 0 THEN regr_intercept(temp_anomaly_C, months_since_1960) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(months_since_1960) > 0 AND var_pop(temp_anomaly_C) > 0
            THEN power(corr(temp_anomaly_C, months_since_1960), 2) END AS r2
FROM engineer_features GROUP BY region
