-- Forward/backward fills along (year, month, region) and event flags by month.
WITH o AS (
    SELECT *,
      coalesce(last_value(ch4_ppb IGNORE NULLS) OVER w_f, first_value(ch4_ppb IGNORE NULLS) OVER w_b) AS ch4_f,
      coalesce(last_value(n2o_ppb IGNORE NULLS) OVER w_f, first_value(n2o_ppb IGNORE NULLS) OVER w_b) AS n2o_f,
      coalesce(last_value(co2_emissions_Gt IGNORE NULLS) OVER w_f, first_value(co2_emissions_Gt IGNORE NULLS) OVER w_b, 0.0) AS em_f,
      coalesce(last_value(land_use_Gt IGNORE NULLS) OVER w_f, first_value(land_use_Gt IGNORE NULLS) OVER w_b, 0.0) AS lu_f
    FROM collect_panel
    WINDOW w_f AS (ORDER BY year, month, region ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_b AS (ORDER BY year, month, region ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), ev AS (
    SELECT p.date, count(e.event_id) AS events
    FROM (SELECT DISTINCT date FROM collect_panel) p LEFT JOIN eruption_calendar e
      ON p.date >= date_trunc('month', e.start_month) AND p.date < date_trunc('month', e.start_month) + to_months(e.months)
    GROUP BY p.date
)
SELECT o.year, o.month, o.region, o.date, o.temp_anomaly_C, o.co2_ppm, o.ch4_f AS ch4_ppb, o.n2o_f AS n2o_ppb,
       o.solar_W_m2, o.em_f AS co2_emissions_Gt, o.lu_f AS land_use_Gt,
       CASE WHEN ev.events > 0 THEN 1 ELSE 0 END AS volcanic_flag,
       CASE WHEN ev.events > 0 THEN 0.15 ELSE 0.08 END AS aerosol_AOD
FROM o JOIN ev USING (date)
