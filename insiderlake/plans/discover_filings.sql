-- discover_filings: reference result in DuckDB SQL over the landed tables.
WITH dok AS (
    SELECT fetch_id, fetched_at, body FROM directory_responses
    WHERE CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END = 'ok' AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
), chosen AS (
    SELECT body::JSON AS doc FROM dok ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1
), members AS (
    SELECT doc, unnest(json_keys(doc)) AS member, generate_subscripts(json_keys(doc), 1) - 1 AS pos FROM chosen
), directory AS (
    SELECT CAST(pos AS INTEGER) AS pos,
           CASE WHEN length(((doc -> member) ->> 'cik_str')) < 10 THEN lpad(((doc -> member) ->> 'cik_str'), 10, '0') ELSE ((doc -> member) ->> 'cik_str') END AS cik,
           (doc -> member) ->> 'ticker' AS ticker,
           (doc -> member) ->> 'title' AS title
    FROM members
),
ok AS (
    SELECT fetch_id, cik, body::JSON AS doc FROM submission_responses
    WHERE CASE WHEN status = 429 OR coalesce(contains(body, 'Request Rate Threshold Exceeded'), false) THEN 'throttled'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN status >= 400 THEN 'client_error' ELSE 'ok' END = 'ok' AND body IS NOT NULL AND json_valid(body)
), arrays AS (
    SELECT fetch_id, cik,
           CAST(json_extract(doc, '$.filings.recent.accessionNumber') AS VARCHAR[]) AS acc,
           CAST(json_extract(doc, '$.filings.recent.form') AS VARCHAR[]) AS form,
           CAST(json_extract(doc, '$.filings.recent.acceptanceDateTime') AS VARCHAR[]) AS ts
    FROM ok
    WHERE json_type(doc, '$.filings.recent.accessionNumber') = 'ARRAY'
      AND json_type(doc, '$.filings.recent.form') = 'ARRAY'
      AND json_type(doc, '$.filings.recent.acceptanceDateTime') = 'ARRAY'
), positions AS (
    SELECT fetch_id, cik, i - 1 AS pos, acc[i] AS accession_number, form[i] AS form,
           CASE WHEN regexp_matches(ts[i], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$') THEN TRY_CAST(ts[i] AS TIMESTAMPTZ) END AS acceptance_datetime
    FROM arrays, range(1, least(len(acc), len(form), len(ts)) + 1) AS r(i)
),
refs AS (
    SELECT cik, accession_number, acceptance_datetime FROM positions
    WHERE form = '4' AND acceptance_datetime IS NOT NULL AND cik IN (SELECT cik FROM directory)
),
fresh AS (
    SELECT * FROM refs
    WHERE accession_number NOT IN (SELECT accession_number FROM to_process)
      AND accession_number NOT IN (SELECT accession_number FROM processed_filings)
),
run AS (SELECT greatest((SELECT max(fetched_at) FROM directory_responses), (SELECT max(fetched_at) FROM submission_responses)) AS ts)
SELECT min((cik, acceptance_datetime))[1] AS cik, accession_number, 'pending' AS status,
       min((cik, acceptance_datetime))[2] AS acceptance_datetime, (SELECT ts FROM run) AS created_at
FROM fresh GROUP BY accession_number
