-- Entity-years that are repeated, have padded names, or lack a measure on every copy.
SELECT country, year, count(*) AS copies,
       count(*) > 1 AS duplicate,
       country <> trim(country, E' \t\r\n') AS padded_name,
       count(co2_emissions_total) = 0 AS no_emissions,
       count(land_use_change_co2) = 0 AS no_land_use
FROM indicator_rows
GROUP BY country, year
HAVING count(*) > 1 OR country <> trim(country, E' \t\r\n') OR count(co2_emissions_total) = 0 OR count(land_use_change_co2) = 0
