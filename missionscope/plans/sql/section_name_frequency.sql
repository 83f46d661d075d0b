-- Known offices having each exact section name, and their share of all office ids.
-- using: clean_model
SELECT section_name, count(DISTINCT office_id) AS n_offices,
       count(DISTINCT office_id) / (SELECT count(DISTINCT sede_id) FROM office_extract) AS share_of_offices
FROM sections
WHERE section_name IS NOT NULL AND office_id IN (SELECT sede_id FROM office_extract)
GROUP BY section_name
