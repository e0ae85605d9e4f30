-- backlog_summary: reference result in DuckDB SQL over the landed tables.
WITH unfinished AS (
    SELECT DISTINCT * FROM to_process
    WHERE accession_number NOT IN (SELECT accession_number FROM processed_filings)
),
usable AS (
    SELECT * FROM filing_responses WHERE CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END = 'ok' AND body IS NOT NULL
)
SELECT u.status AS stored_status,
       CASE WHEN u.accession_number IN (SELECT accession_number FROM usable) THEN 'usable'
            WHEN u.accession_number IN (SELECT accession_number FROM filing_responses) THEN 'failed'
            ELSE 'none' END AS payload,
       count(*) AS filings, min(created_at) AS oldest_created_at
FROM unfinished u GROUP BY ALL
