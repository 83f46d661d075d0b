-- using: clean_model
, cut AS (
    SELECT office_id, url, rtrim(regexp_extract(url, '^[^?#]*'), ' /') AS a FROM social_links
), bare AS (
    SELECT office_id, url, regexp_replace(regexp_replace(a, '^https?://', '', 'i'), '^www\.', '', 'i') AS a FROM cut
), accounts AS (
    SELECT office_id, url, lower(split_part(a, '/', 1)) || substr(a, length(split_part(a, '/', 1)) + 1) AS account FROM bare
), listed AS (
    SELECT account, office_id, count(*) AS n_links, count(DISTINCT url) AS n_spellings FROM accounts GROUP BY account, office_id
)
SELECT account, office_id,
       CASE WHEN regexp_matches(account, '[tT]witter') THEN 'Twitter'
            WHEN regexp_matches(account, '[iI]nstagram') THEN 'Instagram'
            WHEN regexp_matches(account, '[fF]acebook') THEN 'Facebook'
            WHEN regexp_matches(account, '[lL]inkedin') THEN 'Linkedin'
            WHEN regexp_matches(account, '[fF]lickr') THEN 'Flickr'
            WHEN regexp_matches(account, '[yY]outube') THEN 'Youtube' ELSE '' END AS platform,
       n_links, n_spellings, count(*) OVER (PARTITION BY account) AS n_offices
FROM listed
