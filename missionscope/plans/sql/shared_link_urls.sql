-- URLs used by two or more distinct offices.
-- using: clean_model
SELECT url, count(*) AS n_offices, list_sort(list(office_id)) AS offices
FROM (SELECT DISTINCT url, office_id FROM social_links) p
GROUP BY url HAVING count(*) >= 2
