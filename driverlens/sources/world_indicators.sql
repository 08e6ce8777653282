-- Yearly world emissions and land use: the exact 'World' entity, else the first entity containing it.
WITH rows AS (
    SELECT country, year, co2_emissions_total AS co2_emissions_Gt, land_use_change_co2 AS land_use_Gt
    FROM indicator_rows WHERE year IS NOT NULL
), exact AS (
    SELECT * FROM rows WHERE country = 'World'
), loose AS (
    SELECT * FROM rows WHERE lower(country) LIKE '%world%'
), chosen AS (
    SELECT * FROM exact
    UNION ALL
    SELECT * FROM loose WHERE NOT EXISTS (SELECT 1 FROM exact)
)
SELECT year, arg_min(co2_emissions_Gt, country) AS co2_emissions_Gt, arg_min(land_use_Gt, country) AS land_use_Gt
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY country) AS r FROM chosen)
WHERE r = 1
GROUP BY year
