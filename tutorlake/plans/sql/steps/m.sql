m AS (SELECT user_key, date, avg(mastery_score) AS mastery FROM state GROUP BY 1, 2)
