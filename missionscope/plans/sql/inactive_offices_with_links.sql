-- using: clean_model
-- Offices marked inactive in the master list that still have clean social links.
SELECT l.sede_id AS office_id, l.sede_desc_castellano AS office_name,
       count(*) AS n_links, count(DISTINCT s.url) AS n_urls, count(DISTINCT s.platform) AS n_platforms
FROM office_list l JOIN social_links s ON s.office_id = l.sede_id
WHERE l.estado = 'Inactivo'
GROUP BY l.sede_id, l.sede_desc_castellano
ORDER BY n_links DESC, office_id
