-- insight_answers
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY report_kind, report_key ORDER BY requested_at DESC NULLS LAST, reply_id DESC) AS rn
  FROM model_replies) WHERE rn = 1
), a AS (SELECT report_kind, report_key, reply_id, status_code, CASE WHEN status_code IN (200, 201) AND json_valid(body)
    THEN coalesce(json_extract_string(body, '$.response.answer'), '')
    ELSE 'AI insights unavailable at this time.' END AS answer FROM last)
SELECT report_kind, report_key, reply_id, status_code, answer, CASE WHEN regexp_matches(answer, '(?s)<html_output>.*?</html_output>')
    THEN regexp_replace(regexp_extract(answer, '(?s)<html_output>(.*?)</html_output>', 1), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') ELSE answer END AS commentary FROM a
