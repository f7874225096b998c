-- uses: framed_lines
SELECT log_file, line_no, length(message) AS message_length, message_length >= 2000 AS truncated,
       CASE WHEN truncated THEN left(message, 2000) || ' [...PAYLOAD TRUNCATED...]' ELSE message END AS file_message,
       CASE WHEN truncated THEN '[...PAYLOAD TRUNCATED...]' ELSE message END AS console_message
FROM framed_lines
WHERE ts IS NOT NULL
