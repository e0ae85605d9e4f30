-- cik_to_ticker: reference result in DuckDB SQL over the landed tables.
WITH ok AS (
    SELECT fetch_id, fetched_at, body FROM directory_responses
    WHERE CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END = 'ok' AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), chosen AS (
    SELECT body::JSON AS doc FROM ok ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
), members AS (
    SELECT doc, unnest(json_keys(doc)) AS member, generate_subscripts(json_keys(doc), 1) - 1 AS pos FROM chosen
), directory AS (
    SELECT CAST(pos AS INTEGER) AS pos,
           CASE WHEN length(((doc -> member) ->> 'cik_str')) < 10 THEN lpad(((doc -> member) ->> 'cik_str'), 10, '0') ELSE ((doc -> member) ->> 'cik_str') END AS cik,
           (doc -> member) ->> 'ticker' AS ticker,
           (doc -> member) ->> 'title' AS title
    FROM members
)
SELECT cik, arg_max_null(ticker, pos) AS ticker FROM directory GROUP BY cik
