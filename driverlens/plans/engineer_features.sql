-- Per-date derived drivers (first region alphabetically), joined back to every region; complete rows only.
WITH seq AS (
    SELECT date, year, month, co2_ppm, ch4_ppb, n2o_ppb, solar_W_m2, aerosol_AOD
    FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY region) AS r FROM prepare_panel) WHERE r = 1
), d AS (
    SELECT date,
        CAST((year - min(year) OVER ()) * 12 + month - 1 AS INTEGER) AS months_since_1960,
        coalesce(co2_ppm - lag(co2_ppm) OVER w, 0.0) AS co2_growth,
        coalesce(ch4_ppb - lag(ch4_ppb) OVER w, 0.0) AS ch4_growth,
        coalesce(n2o_ppb - lag(n2o_ppb) OVER w, 0.0) AS n2o_growth,
        avg(co2_ppm) OVER w12 AS co2_ppm_ma12,
        avg(ch4_ppb) OVER w12 AS ch4_ppb_ma12,
        avg(solar_W_m2) OVER w12 AS solar_W_m2_ma12,
        avg(aerosol_AOD) OVER w12 AS aerosol_AOD_ma12,
        CASE WHEN aerosol_AOD IS NULL THEN NULL ELSE sum(aerosol_AOD) OVER wc / 100.0 END AS cum_aerosol,
        0.15 * sin(2 * pi() * (row_number() OVER w - 1) / 57.0 + 0.8) AS enso_proxy,
        (co2_ppm - 315.0) * (solar_W_m2 - 1361.0) AS co2_x_solar
    FROM seq
    WINDOW w AS (ORDER BY date),
           w12 AS (ORDER BY date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
           wc AS (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), f AS (
    SELECT p.year, p.month, p.region, p.date, p.temp_anomaly_C, p.co2_ppm, p.ch4_ppb, p.n2o_ppb, p.solar_W_m2,
           p.aerosol_AOD, p.co2_emissions_Gt, p.land_use_Gt, p.volcanic_flag, d.months_since_1960,
           d.co2_growth, d.ch4_growth, d.n2o_growth, d.co2_ppm_ma12, d.ch4_ppb_ma12, d.solar_W_m2_ma12,
           d.aerosol_AOD_ma12, d.cum_aerosol, d.enso_proxy, d.co2_x_solar,
           sin(2 * pi() * p.month / 12.0) AS month_sin, cos(2 * pi() * p.month / 12.0) AS month_cos
    FROM prepare_panel p JOIN d USING (date)
)
SELECT * FROM f
WHERE temp_anomaly_C IS NOT NULL AND co2_ppm IS NOT NULL AND ch4_ppb IS NOT NULL AND n2o_ppb IS NOT NULL
  AND solar_W_m2 IS NOT NULL AND aerosol_AOD IS NOT NULL AND co2_emissions_Gt IS NOT NULL AND land_use_Gt IS NOT NULL
  AND volcanic_flag IS NOT NULL AND months_since_1960 IS NOT NULL AND co2_growth IS NOT NULL AND ch4_growth IS NOT NULL
  AND n2o_growth IS NOT NULL AND co2_ppm_ma12 IS NOT NULL AND ch4_ppb_ma12 IS NOT NULL AND solar_W_m2_ma12 IS NOT NULL
  AND aerosol_AOD_ma12 IS NOT NULL AND cum_aerosol IS NOT NULL AND enso_proxy IS NOT NULL AND co2_x_solar IS NOT NULL
