-- Distinct (office, section name) pairs, nulls kept.
SELECT DISTINCT sede_id AS office_id, sede_desc_castellano AS section_name FROM section_extract
