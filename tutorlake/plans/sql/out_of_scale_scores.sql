-- Each self-reported score outside 1-10 in a valid body, per report, field and
-- topic position (0 for top-level fields).
WITH {{landed_2}},
{{checked}},
items AS (
  SELECT feedback_id, feedback_stage,
         unnest(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[])) AS item,
         unnest(range(1, len(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[])) + 1)) AS pos
  FROM checked WHERE valid),
scores AS (
  SELECT feedback_id, feedback_stage, 'confidence_before_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.confidence_before_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'perceived_understanding_before_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.perceived_understanding_before_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'expected_difficulty_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.expected_difficulty_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'confidence_after_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.confidence_after_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'perceived_understanding_after_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.perceived_understanding_after_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'perceived_difficulty_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.perceived_difficulty_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'overall_confidence_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.overall_confidence_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'overall_motivation_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.overall_motivation_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'overall_stress_score' AS field_name, 0 AS item_position, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.overall_stress_score') END AS INTEGER) AS value FROM checked WHERE valid
  UNION ALL
  SELECT feedback_id, feedback_stage, 'topics_feedback.perceived_understanding_score', pos,
         CAST(json_extract_string(item, '$.perceived_understanding_score') AS INTEGER) FROM items
  UNION ALL
  SELECT feedback_id, feedback_stage, 'topics_feedback.confidence_score', pos,
         CAST(json_extract_string(item, '$.confidence_score') AS INTEGER) FROM items)
SELECT feedback_id, feedback_stage, field_name, CAST(item_position AS INTEGER) AS item_position, value
FROM scores WHERE value IS NOT NULL AND (value < 1 OR value > 10)
