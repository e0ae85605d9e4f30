-- orphan_trades: reference result in DuckDB SQL over the landed tables.
SELECT id, accession_number, created_at FROM sec_filing_transactions
WHERE accession_number NOT IN (SELECT accession_number FROM processed_filings)
