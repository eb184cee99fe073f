-- Sign-up addresses shared by several accounts.
SELECT registration_ip, count(*) AS accounts, list_sort(list(user_id)) AS user_ids
FROM str_user_registration WHERE registration_ip IS NOT NULL AND registration_ip <> ''
GROUP BY 1 HAVING count(*) >= 2
