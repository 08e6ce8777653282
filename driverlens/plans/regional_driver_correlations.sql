-- Pearson r of each feature with the target within each region.
SELECT region, feature,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(temp_anomaly_C) > 0 THEN corr(x, temp_anomaly_C) END AS corr,
       count(*) AS n
FROM feature_long WHERE x IS NOT NULL AND temp_anomaly_C IS NOT NULL
GROUP BY region, feature
