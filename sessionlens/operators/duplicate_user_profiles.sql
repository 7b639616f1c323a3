SELECT user_id, count(*) AS row_count,
       count(DISTINCT {'u': username, 'n': name, 'a': age, 'p': professional, 'c': city, 's': sex}) AS version_count
FROM user_profiles
GROUP BY user_id
HAVING count(*) > 1
