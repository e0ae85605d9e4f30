-- latest_ok_payloads: reference result in DuckDB SQL over the landed tables.
WITH usable AS (
    SELECT * FROM filing_responses WHERE CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END = 'ok' AND body IS NOT NULL
)
SELECT accession_number, arg_min(cik, (fetched_at, fetch_id)) AS cik, min(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
       min(fetched_at) AS fetched_at, arg_min(body, (fetched_at, fetch_id)) AS body
FROM usable GROUP BY accession_number
