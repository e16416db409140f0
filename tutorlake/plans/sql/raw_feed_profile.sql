-- Rows, NULL keys, distinct keys, exact repeats and conflicting keys of each raw feed.
SELECT 'learner_profiles' AS table_name,
       (SELECT count(*) FROM learner_profiles) AS total_rows,
       (SELECT count(*) FROM learner_profiles WHERE NOT (user_id IS NOT NULL AND profile_updated_at IS NOT NULL)) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, profile_updated_at FROM learner_profiles WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM learner_profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM learner_profiles)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id, profile_updated_at FROM (SELECT DISTINCT * FROM learner_profiles WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL)
                             GROUP BY user_id, profile_updated_at HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'question_bank' AS table_name,
       (SELECT count(*) FROM question_bank) AS total_rows,
       (SELECT count(*) FROM question_bank WHERE NOT (question_id IS NOT NULL AND question_version IS NOT NULL)) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT question_id, question_version FROM question_bank WHERE question_id IS NOT NULL AND question_version IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM question_bank) - (SELECT count(*) FROM (SELECT DISTINCT * FROM question_bank)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT question_id, question_version FROM (SELECT DISTINCT * FROM question_bank WHERE question_id IS NOT NULL AND question_version IS NOT NULL)
                             GROUP BY question_id, question_version HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'reference_materials' AS table_name,
       (SELECT count(*) FROM reference_materials) AS total_rows,
       (SELECT count(*) FROM reference_materials WHERE NOT (reference_id IS NOT NULL)) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT reference_id FROM reference_materials WHERE reference_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM reference_materials) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reference_materials)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT reference_id FROM (SELECT DISTINCT * FROM reference_materials WHERE reference_id IS NOT NULL)
                             GROUP BY reference_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'learning_events' AS table_name,
       (SELECT count(*) FROM learning_events) AS total_rows,
       (SELECT count(*) FROM learning_events WHERE NOT (event_id IS NOT NULL)) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT event_id FROM learning_events WHERE event_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM learning_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM learning_events)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM learning_events WHERE event_id IS NOT NULL)
                             GROUP BY event_id HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'learning_feedback' AS table_name,
       (SELECT count(*) FROM learning_feedback) AS total_rows,
       (SELECT count(*) FROM learning_feedback WHERE NOT (feedback_id IS NOT NULL)) AS null_key_rows,
       (SELECT count(*) FROM (SELECT DISTINCT feedback_id FROM learning_feedback WHERE feedback_id IS NOT NULL)) AS distinct_keys,
       (SELECT count(*) FROM learning_feedback) - (SELECT count(*) FROM (SELECT DISTINCT * FROM learning_feedback)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT feedback_id FROM (SELECT DISTINCT * FROM learning_feedback WHERE feedback_id IS NOT NULL)
                             GROUP BY feedback_id HAVING count(*) >= 2)) AS conflicting_keys
