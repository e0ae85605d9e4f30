-- processing_latency: reference result in DuckDB SQL over the landed tables.
WITH acceptance AS (
    SELECT accession_number, min(acceptance_datetime) AS acceptance FROM sec_filing_transactions GROUP BY 1
), lat AS (
    SELECT a.acceptance, epoch_us(p.processed_at) - epoch_us(a.acceptance) AS micros
    FROM processed_filings p JOIN acceptance a USING (accession_number)
)
SELECT CAST(date_trunc('month', timezone('UTC', acceptance)) AS DATE) AS month, count(*) AS filings,
       CAST(sum(micros) AS DOUBLE) / count(*) / 1000000.0 AS mean_seconds,
       CAST(floor(max(micros) / 1000000) AS BIGINT) AS max_seconds
FROM lat GROUP BY 1
