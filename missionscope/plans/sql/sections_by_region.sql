-- Offices of clean countries, their clean sections and the mean per office, per region.
-- using: clean_model
SELECT r.region_name, count(*) AS n_offices, CAST(coalesce(sum(s.n_sections), 0) AS BIGINT) AS n_sections,
       round(coalesce(sum(s.n_sections), 0) / count(*), 1) AS avg_sections
FROM offices o
JOIN (SELECT DISTINCT country_code, region_id FROM countries) c ON c.country_code = o.country_code
JOIN regions r ON r.region_id = c.region_id
LEFT JOIN section_counts s ON s.office_id = o.office_id
GROUP BY r.region_name
