SELECT * EXCLUDE (payer_name, month) FROM payout_metrics WHERE provider IS NOT NULL
