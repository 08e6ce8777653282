-- The feature table in long form: one row per feature-table row and feature.
UNPIVOT (SELECT year, month, region, date, temp_anomaly_C, co2_ppm, ch4_ppb, n2o_ppb, solar_W_m2, aerosol_AOD, co2_emissions_Gt, land_use_Gt, volcanic_flag, months_since_1960, co2_growth, ch4_growth, n2o_growth, co2_ppm_ma12, ch4_ppb_ma12, solar_W_m2_ma12, aerosol_AOD_ma12, cum_aerosol, enso_proxy, co2_x_solar, month_sin, month_cos FROM engineer_features)
ON co2_ppm, ch4_ppb, n2o_ppb, solar_W_m2, aerosol_AOD, co2_emissions_Gt, land_use_Gt, volcanic_flag, months_since_1960, co2_growth, ch4_growth, n2o_growth, co2_ppm_ma12, ch4_ppb_ma12, solar_W_m2_ma12, aerosol_AOD_ma12, cum_aerosol, enso_proxy, co2_x_solar, month_sin, month_cos INTO NAME feature VALUE x
