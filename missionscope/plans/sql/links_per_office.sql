-- Links, distinct URLs and platforms of every office id, zero included.
-- using: clean_model
SELECT o.office_id, count(l.url) AS n_links, count(DISTINCT l.url) AS n_distinct_urls, count(DISTINCT l.platform) AS n_platforms
FROM (SELECT DISTINCT sede_id AS office_id FROM office_extract) o
LEFT JOIN (SELECT * FROM social_links) l ON l.office_id = o.office_id
GROUP BY o.office_id
