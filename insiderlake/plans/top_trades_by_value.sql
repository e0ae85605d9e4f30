-- top_trades_by_value: reference result in DuckDB SQL over the landed tables.
WITH committed AS (
    SELECT * FROM sec_filing_transactions
    WHERE accession_number IN (SELECT accession_number FROM processed_filings)
)
SELECT CAST(row_number() OVER (ORDER BY abs(value) DESC, id) AS INTEGER) AS rank,
       id, accession_number, ticker, insider_name, trade_type, qty, value
FROM committed WHERE value IS NOT NULL ORDER BY abs(value) DESC, id LIMIT 100
