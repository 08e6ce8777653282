-- Pearson r of each feature with the target over all rows; null for a constant side.
SELECT feature,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(temp_anomaly_C) > 0 THEN corr(x, temp_anomaly_C) END AS corr,
       abs(CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(temp_anomaly_C) > 0 THEN corr(x, temp_anomaly_C) END) AS abs_corr,
       count(*) AS n
FROM feature_long WHERE x IS NOT NULL AND temp_anomaly_C IS NOT NULL
GROUP BY feature
