-- amendments_excluded: reference result in DuckDB SQL over the landed tables.
WITH ok AS (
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
)
SELECT accession_number, min(cik) AS cik, min(acceptance_datetime) AS acceptance_datetime
FROM positions WHERE form = '4/A' AND acceptance_datetime IS NOT NULL GROUP BY accession_number
