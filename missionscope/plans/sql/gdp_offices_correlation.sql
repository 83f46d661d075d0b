-- Pearson and Spearman (mean ranks for ties) correlation of GDP and office count.
-- using: clean_model
, points AS (
    SELECT c.gdp, CAST((SELECT count(*) FROM offices f WHERE f.country_code = c.country_code) AS DOUBLE) AS n
    FROM countries c
), ranked AS (
    SELECT gdp, n,
           (rank() OVER (ORDER BY gdp) + count(*) OVER (PARTITION BY gdp) - 1 + rank() OVER (ORDER BY gdp)) / 2.0 AS rg,
           (rank() OVER (ORDER BY n) + count(*) OVER (PARTITION BY n) - 1 + rank() OVER (ORDER BY n)) / 2.0 AS rn
    FROM points
)
SELECT count(*) AS n_countries,
       CASE WHEN count(*) >= 2 AND var_pop(gdp) > 0 AND var_pop(n) > 0 THEN corr(gdp, n) END AS pearson_r,
       CASE WHEN count(*) >= 2 AND var_pop(rg) > 0 AND var_pop(rn) > 0 THEN corr(rg, rn) END AS spearman_r
FROM ranked
