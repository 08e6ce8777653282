-- Grid cells averaged by the cosine of their latitude, beside the published series of the same area.
WITH cells AS (
    SELECT *, CAST(split_part(substr(region, 6), CASE WHEN region LIKE '%N\_%' ESCAPE '\' THEN 'N' ELSE 'S' END, 1) AS DOUBLE) AS latitude,
        CASE WHEN region LIKE '%N\_%' ESCAPE '\' THEN 'NH' ELSE 'SH' END AS half
    FROM regional_target WHERE regexp_full_match(region, 'cell_[0-9]+(\.[0-9]+)?[NS]_[0-9]+(\.[0-9]+)?[EW]')
), placed AS (
    SELECT half AS area, * FROM cells WHERE latitude <= 90
    UNION ALL SELECT 'Global', * FROM cells WHERE latitude <= 90
), means AS (
    SELECT area, year, month, count(*) AS cells, sum(cos(radians(latitude)) * temp_anomaly_C) / sum(cos(radians(latitude))) AS c
    FROM placed GROUP BY area, year, month
), compared AS (
    SELECT m.*, p.temp_anomaly_C AS p, m.c - p.temp_anomaly_C AS d
    FROM means m LEFT JOIN regional_target p ON p.region = m.area AND p.year = m.year AND p.month = m.month
)
SELECT area, year, month, make_date(year, month, 1) AS date, cells, CASE WHEN abs(c) < 1e-9 THEN 0 ELSE c END AS cells_C,
    CASE WHEN abs(p) < 1e-9 THEN 0 ELSE p END AS published_C, CASE WHEN abs(d) < 1e-9 THEN 0 ELSE d END AS difference_C
FROM compared
