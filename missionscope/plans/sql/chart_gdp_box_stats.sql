-- Box statistics of clean-country GDP per region: interpolated quartiles, 1.5 IQR whiskers, outliers.
-- using: clean_model
, quartiles AS (
    SELECT region_id, quantile_cont(gdp, 0.25) AS q1, quantile_cont(gdp, 0.5) AS median, quantile_cont(gdp, 0.75) AS q3
    FROM countries GROUP BY region_id
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM quartiles
)
SELECT r.region_name, f.q1, f.median, f.q3,
       least(min(c.gdp) FILTER (WHERE c.gdp >= f.lo AND c.gdp <= f.hi), f.q1) AS whisker_low,
       greatest(max(c.gdp) FILTER (WHERE c.gdp >= f.lo AND c.gdp <= f.hi), f.q3) AS whisker_high,
       coalesce(list_sort(list(c.gdp) FILTER (WHERE c.gdp < f.lo OR c.gdp > f.hi)), []::DOUBLE[]) AS outliers
FROM fenced f JOIN countries c ON c.region_id = f.region_id JOIN regions r ON r.region_id = f.region_id
GROUP BY r.region_name, f.q1, f.median, f.q3, f.lo, f.hi
ORDER BY median, region_name
