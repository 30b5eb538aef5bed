SELECT user_id,
       CAST(2024 - year(birthdate) - CASE WHEN month(birthdate) > 9 OR (month(birthdate) = 9 AND day(birthdate) > 1) THEN 1 ELSE 0 END AS INTEGER) AS age,
       CASE WHEN a BETWEEN 15 AND 17 THEN '15-17' WHEN a BETWEEN 18 AND 24 THEN '18-24' WHEN a BETWEEN 25 AND 34 THEN '25-34'
            WHEN a BETWEEN 35 AND 44 THEN '35-44' WHEN a BETWEEN 45 AND 54 THEN '45-54' WHEN a BETWEEN 55 AND 64 THEN '55-64'
            ELSE '65+' END AS age_group
FROM (SELECT *, 2024 - year(birthdate) - CASE WHEN month(birthdate) > 9 OR (month(birthdate) = 9 AND day(birthdate) > 1) THEN 1 ELSE 0 END AS a FROM users)
