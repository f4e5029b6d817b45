SELECT * FROM delivered_mart_finance_daily
