-- insider_net_flow: reference result in DuckDB SQL over the landed tables.
WITH committed AS (
    SELECT * FROM sec_filing_transactions
    WHERE accession_number IN (SELECT accession_number FROM processed_filings)
)
SELECT upper(trim(ticker)) AS ticker_key, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       CAST(sum(qty) AS BIGINT) AS net_qty, CAST(sum(value) AS DECIMAL(28,2)) AS net_value,
       CAST(coalesce(sum(value) FILTER (WHERE trade_type = 'P'), 0) AS DECIMAL(28,2)) AS buy_value,
       CAST(coalesce(sum(value) FILTER (WHERE trade_type = 'S'), 0) AS DECIMAL(28,2)) AS sell_value,
       count(DISTINCT accession_number) AS n_filings, count(DISTINCT insider_name) AS n_insiders
FROM committed WHERE trade_date IS NOT NULL GROUP BY ALL
