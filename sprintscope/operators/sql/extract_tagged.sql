-- extract_tagged
WITH a AS (SELECT reply_id, CASE WHEN status_code IN (200, 201) AND json_valid(body)
    THEN coalesce(json_extract_string(body, '$.response.answer'), '')
    ELSE 'AI insights unavailable at this time.' END AS answer FROM model_replies)
SELECT reply_id, answer, CASE WHEN regexp_matches(answer, '(?s)<html_output>.*?</html_output>')
    THEN regexp_replace(regexp_extract(answer, '(?s)<html_output>(.*?)</html_output>', 1), '^[\t\n\x{0B}\f\r\x{85}\pZ]+|[\t\n\x{0B}\f\r\x{85}\pZ]+$', '', 'g') ELSE answer END AS commentary FROM a
