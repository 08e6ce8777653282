-- Rows and non-null counts of every panel column.
WITH c AS (
    SELECT count(*) AS rows, count(year) AS year, count(month) AS month, count(region) AS region, count(date) AS date,
           count(temp_anomaly_C) AS temp_anomaly_C, count(co2_ppm) AS co2_ppm, count(ch4_ppb) AS ch4_ppb,
           count(n2o_ppb) AS n2o_ppb, count(solar_W_m2) AS solar_W_m2, count(co2_emissions_Gt) AS co2_emissions_Gt,
           count(land_use_Gt) AS land_use_Gt
    FROM collect_panel
), u AS (
    UNPIVOT c ON year, month, region, date, temp_anomaly_C, co2_ppm, ch4_ppb, n2o_ppb, solar_W_m2, co2_emissions_Gt, land_use_Gt
    INTO NAME column_name VALUE non_null
)
SELECT column_name, rows, non_null, non_null < rows AS any_null, non_null = 0 AS all_null FROM u
