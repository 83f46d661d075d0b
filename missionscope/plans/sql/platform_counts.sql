-- Links, offices and distinct URLs per platform label.
-- using: clean_model
SELECT platform, count(*) AS n_links, count(DISTINCT office_id) AS n_offices, count(DISTINCT url) AS n_distinct_urls
FROM social_links GROUP BY platform
