-- json_to_trades: reference result in DuckDB SQL over the landed tables.
SELECT accession_number, x, acceptance_datetime, filing_datetime, trade_date, ticker, insider_name, title,
       is_officer, is_dir, is_10_percent_owner, trade_type, price, qty, value
FROM sec_filing_transactions
