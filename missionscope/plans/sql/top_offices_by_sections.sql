-- The twenty office ids with most clean sections, ties by id.
-- using: clean_model
, ranked AS (
    SELECT o.office_id, o.office_name, CAST(coalesce(s.n_sections, 0) AS BIGINT) AS n_sections
    FROM (SELECT sede_id AS office_id, min(sede_desc_castellano) AS office_name FROM office_extract
          WHERE sede_id IS NOT NULL GROUP BY sede_id) o
    LEFT JOIN section_counts s ON s.office_id = o.office_id
)
SELECT CAST(row_number() OVER (ORDER BY n_sections DESC, office_id) AS INTEGER) AS rank, office_id, office_name, n_sections
FROM ranked ORDER BY n_sections DESC, office_id LIMIT 20
