SELECT * EXCLUDE (month) FROM payment_metrics WHERE payment_method IS NOT NULL
