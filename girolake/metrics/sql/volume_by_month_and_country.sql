SELECT period AS metric_time__month, place AS corridor__country_name, tpv_usd, take_rate
FROM transfer_metrics
WHERE level = 'month and country'
