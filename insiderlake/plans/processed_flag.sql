-- processed_flag: reference result in DuckDB SQL over the landed tables.
SELECT DISTINCT accession_number,
       accession_number IN (SELECT accession_number FROM processed_filings) AS processed
FROM filing_responses
