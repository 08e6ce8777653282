-- Regional target rows with gmean gases, irradiance and world indicators; yearly measures
-- forward-filled over the whole panel in (year, month, region) order, then incomplete rows dropped.
WITH gases AS (
    SELECT year, month,
           max(value) FILTER (WHERE gas = 'co2') AS co2_ppm,
           max(value) FILTER (WHERE gas = 'ch4') AS ch4_ppb,
           max(value) FILTER (WHERE gas = 'n2o') AS n2o_ppb
    FROM current_gas_series WHERE site = 'gmean' GROUP BY year, month
), joined AS (
    SELECT t.year, t.month, t.region, t.date, t.temp_anomaly_C, g.co2_ppm, g.ch4_ppb, g.n2o_ppb,
           s.solar_W_m2, w.co2_emissions_Gt, w.land_use_Gt
    FROM regional_target t
    LEFT JOIN gases g ON t.year = g.year AND t.month = g.month
    LEFT JOIN solar_by_month s ON t.year = s.year AND t.month = s.month
    LEFT JOIN world_indicators w ON t.year = w.year
), filled AS (
    SELECT year, month, region, date, temp_anomaly_C, co2_ppm, ch4_ppb, n2o_ppb, solar_W_m2,
        last_value(co2_emissions_Gt IGNORE NULLS) OVER (ORDER BY year, month, region ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS co2_emissions_Gt,
        last_value(land_use_Gt IGNORE NULLS) OVER (ORDER BY year, month, region ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS land_use_Gt
    FROM joined
)
SELECT * FROM filled WHERE temp_anomaly_C IS NOT NULL AND co2_ppm IS NOT NULL
