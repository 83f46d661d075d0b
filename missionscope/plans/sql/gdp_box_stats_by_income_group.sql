-- Box statistics of clean-country GDP per income group (missing group is null).
-- using: clean_model
, vals AS (
    SELECT m.income_group, c.gdp FROM countries c LEFT JOIN country_meta m ON m.country_code = c.country_code
), quartiles AS (
    SELECT income_group, count(*) AS n, quantile_cont(gdp, 0.25) AS q1, quantile_cont(gdp, 0.5) AS median,
           quantile_cont(gdp, 0.75) AS q3
    FROM vals GROUP BY income_group
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles
)
SELECT f.income_group, f.n AS n_countries, f.q1, f.median, f.q3,
       least(min(v.gdp) FILTER (WHERE v.gdp >= f.lo AND v.gdp <= f.hi), f.q1) AS whisker_low,
       greatest(max(v.gdp) FILTER (WHERE v.gdp >= f.lo AND v.gdp <= f.hi), f.q3) AS whisker_high,
       coalesce(list_sort(list(v.gdp) FILTER (WHERE v.gdp < f.lo OR v.gdp > f.hi)), []::DOUBLE[]) AS outliers
FROM fenced f JOIN vals v ON v.income_group IS NOT DISTINCT FROM f.income_group
GROUP BY f.income_group, f.n, f.q1, f.median, f.q3, f.lo, f.hi
ORDER BY median, income_group NULLS LAST
