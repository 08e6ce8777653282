-- Correlations as scores with categories and ranks.
SELECT feature, corr AS score,
       CASE WHEN feature IN ('co2_ppm', 'ch4_ppb', 'n2o_ppb', 'co2_emissions_Gt', 'land_use_Gt', 'co2_growth', 'ch4_growth',
                             'n2o_growth', 'co2_ppm_ma12', 'ch4_ppb_ma12', 'co2_x_solar') THEN 'GHG'
            WHEN feature IN ('aerosol_AOD', 'volcanic_flag', 'aerosol_AOD_ma12', 'cum_aerosol', 'enso_proxy') THEN 'Natural'
            WHEN feature IN ('solar_W_m2', 'solar_W_m2_ma12') THEN 'Solar'
            WHEN feature IN ('month_sin', 'month_cos') THEN 'Seasonal'
            WHEN feature = 'months_since_1960' THEN 'Temporal' END AS category,
       CAST(row_number() OVER (ORDER BY round(corr, 12) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM target_correlations
