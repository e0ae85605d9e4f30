-- response_outcome_counts: reference result in DuckDB SQL over the landed tables.
WITH triage AS (
    SELECT DISTINCT 'directory' AS kind, fetch_id, '' AS key, status, CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END AS outcome, fetched_at FROM directory_responses
    UNION ALL
    SELECT DISTINCT 'submissions', fetch_id, cik, status, CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END, fetched_at FROM submission_responses
    UNION ALL
    SELECT DISTINCT 'feed', fetch_id, CAST(page AS VARCHAR), status, CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END, fetched_at FROM feed_responses
    UNION ALL
    SELECT DISTINCT 'filing', fetch_id, accession_number, status, CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END, fetched_at FROM filing_responses
)
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, kind, outcome, count(*) AS responses
FROM triage GROUP BY ALL
