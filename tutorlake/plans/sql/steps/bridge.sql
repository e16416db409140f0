bridge AS (SELECT DISTINCT practice_id, user_id, session_id, taxonomy_id FROM attempts
           WHERE taxonomy_id IS NOT NULL AND practice_id IS NOT NULL)
