-- history_overflow: reference result in DuckDB SQL over the landed tables.
WITH ok AS (
    SELECT cik, fetch_id, fetched_at, body::JSON AS doc FROM submission_responses
    WHERE CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END = 'ok' AND body IS NOT NULL AND json_valid(body)
), latest AS (
    SELECT cik, arg_max(doc, (fetched_at, fetch_id)) AS doc FROM ok GROUP BY cik
)
SELECT cik, CAST(json_array_length(doc, '$.filings.recent.accessionNumber') AS INTEGER) AS recent_entries,
       CAST(json_array_length(doc, '$.filings.files') AS INTEGER) AS older_files
FROM latest WHERE json_type(doc, '$.filings.files') = 'ARRAY' AND json_array_length(doc, '$.filings.files') > 0
