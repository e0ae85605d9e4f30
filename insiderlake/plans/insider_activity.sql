-- insider_activity: reference result in DuckDB SQL over the landed tables.
WITH committed AS (
    SELECT * FROM sec_filing_transactions
    WHERE accession_number IN (SELECT accession_number FROM processed_filings)
)
SELECT insider_name, count(DISTINCT accession_number) AS n_filings, count(*) AS n_trades,
       CAST(sum(value) AS DECIMAL(28,2)) AS net_value, min(trade_date) AS first_trade_date,
       max(trade_date) AS last_trade_date, list_sort(list(DISTINCT ticker)) AS tickers
FROM committed GROUP BY insider_name
