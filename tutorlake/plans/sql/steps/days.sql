days AS (SELECT user_key, date FROM a UNION SELECT user_key, date FROM p UNION SELECT user_key, date FROM m)
