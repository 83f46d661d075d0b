-- Candidate link pieces that fail the prefix test, with a reason.
-- using: clean_model
SELECT office_id, url,
       CASE WHEN url = '' THEN 'empty'
            WHEN regexp_matches(url, '^\s') THEN 'leading_space'
            WHEN starts_with(url, '@') THEN 'handle'
            ELSE 'unknown_prefix' END AS reason
FROM link_candidates
WHERE NOT (starts_with(url, 'http') OR starts_with(url, 'www') OR starts_with(url, 'twitter')
   OR starts_with(url, 'Twitter') OR starts_with(url, 'facebook') OR starts_with(url, 'Facebook')
   OR starts_with(url, 'instagram') OR starts_with(url, 'Instagram') OR starts_with(url, 'linkedin'))
