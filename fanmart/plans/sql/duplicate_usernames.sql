-- Handles shared once surrounding blanks and case are ignored.
WITH n AS (SELECT user_id, lower(regexp_replace(username, '^\s+|\s+$', '', 'g')) AS normalized_username FROM stg_user)
SELECT normalized_username, count(*) AS users, list_sort(list(user_id)) AS user_ids
FROM n WHERE normalized_username IS NOT NULL AND normalized_username <> ''
GROUP BY 1 HAVING count(*) >= 2
