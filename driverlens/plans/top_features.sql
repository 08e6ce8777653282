-- The three highest signed scores.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY round(score, 12) DESC, feature) AS INTEGER) AS rank, feature, score
    FROM driver_scores WHERE score IS NOT NULL) WHERE rank <= 3
