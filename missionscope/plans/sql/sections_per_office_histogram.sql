-- Number of distinct offices per clean-section count.
-- using: clean_model
SELECT CAST(coalesce(s.n_sections, 0) AS BIGINT) AS n_sections, count(*) AS n_offices
FROM (SELECT DISTINCT sede_id AS office_id FROM office_extract) o LEFT JOIN section_counts s ON s.office_id = o.office_id
GROUP BY ALL
