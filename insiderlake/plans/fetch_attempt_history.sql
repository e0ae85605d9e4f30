-- fetch_attempt_history: reference result in DuckDB SQL over the landed tables.
WITH fetches AS (
    SELECT DISTINCT accession_number, fetch_id, fetched_at, CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END AS outcome, body IS NOT NULL AS has_body
    FROM filing_responses
)
SELECT accession_number,
       CAST(count(*) AS INTEGER) AS attempts,
       CAST(count(*) FILTER (WHERE outcome = 'ok') AS INTEGER) AS ok,
       CAST(count(*) FILTER (WHERE outcome = 'throttled') AS INTEGER) AS throttled,
       CAST(count(*) FILTER (WHERE outcome = 'server_error') AS INTEGER) AS server_error,
       CAST(count(*) FILTER (WHERE outcome = 'client_error') AS INTEGER) AS client_error,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       min(fetched_at) FILTER (WHERE outcome = 'ok' AND has_body) AS first_ok_at
FROM fetches GROUP BY accession_number
