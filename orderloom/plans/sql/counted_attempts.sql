-- uses: parsed_replies
SELECT *
FROM parsed_replies
WHERE attempt BETWEEN 1 AND 3
QUALIFY attempt <= min(if(http_status < 400, attempt, 3)) OVER (PARTITION BY request_id)
