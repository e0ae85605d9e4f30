-- backlog_next_batch: reference result in DuckDB SQL over the landed tables.
WITH unfinished AS (
    SELECT DISTINCT * FROM to_process
    WHERE accession_number NOT IN (SELECT accession_number FROM processed_filings)
)
SELECT cik, accession_number, 'pending' AS status, acceptance_datetime, created_at,
       CAST(row_number() OVER (ORDER BY created_at, accession_number) AS INTEGER) AS rank
FROM unfinished ORDER BY created_at, accession_number LIMIT 500
