-- Clean sections per distinct (office id, fixed code), zero included.
-- using: clean_model
SELECT p.office_id, p.country_code, CAST(coalesce(s.n_sections, 0) AS BIGINT) AS n_sections
FROM (SELECT DISTINCT office_id, country_code FROM offices) p LEFT JOIN section_counts s ON s.office_id = p.office_id
