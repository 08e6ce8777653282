-- Count, mean, population sd, min and max of each feature and the target.
SELECT feature, count(x) AS n, avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS min, max(x) AS max
FROM (SELECT feature, CAST(x AS DOUBLE) AS x FROM feature_long
      UNION ALL SELECT 'temp_anomaly_C', temp_anomaly_C FROM engineer_features)
GROUP BY feature
