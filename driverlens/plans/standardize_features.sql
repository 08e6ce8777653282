-- Z-scores of the 21 features over all rows (population sd); a constant feature gives 0.
WITH z AS (
    SELECT l.year, l.month, l.region, l.date, l.temp_anomaly_C, l.feature,
           CASE WHEN s.sd > 0 THEN (l.x - s.m) / s.sd ELSE 0.0 END AS z
    FROM feature_long l JOIN (SELECT feature, avg(x) AS m, stddev_pop(x) AS sd FROM feature_long GROUP BY feature) s USING (feature)
)
PIVOT z ON feature IN ('co2_ppm', 'ch4_ppb', 'n2o_ppb', 'solar_W_m2', 'aerosol_AOD', 'co2_emissions_Gt', 'land_use_Gt', 'volcanic_flag', 'months_since_1960', 'co2_growth', 'ch4_growth', 'n2o_growth', 'co2_ppm_ma12', 'ch4_ppb_ma12', 'solar_W_m2_ma12', 'aerosol_AOD_ma12', 'cum_aerosol', 'enso_proxy', 'co2_x_solar', 'month_sin', 'month_cos') USING first(z) GROUP BY year, month, region, date, temp_anomaly_C
