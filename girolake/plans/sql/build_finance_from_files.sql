SELECT * FROM scan_mart_finance_daily
