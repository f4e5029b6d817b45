WITH currencies AS (
    SELECT unnest(['MXN', 'GTQ', 'HNL', 'COP', 'USD', 'DOP', 'PEN', 'BRL', 'CRC']) AS code
), unlisted(model, column_name, found) AS (
    SELECT 'stg_payments', 'currency', list(currency) FROM stg_payments WHERE currency != 'USD'
    UNION ALL
    SELECT 'stg_payments', 'status', list(status) FROM stg_payments
    WHERE status NOT IN ('SUCCESSFUL', 'FAILED', 'REFUNDED', 'PENDING_USER_ACTION', 'STARTED')
    UNION ALL
    SELECT 'stg_payments', 'payment_method', list(payment_method) FROM stg_payments
    WHERE payment_method NOT IN ('CARD', 'APPLE_PAY', 'CASH', 'WALLET_POC', 'ACH')
    UNION ALL
    SELECT 'stg_disbursements', 'disbursement_method', list(disbursement_method)
    FROM stg_disbursements
    WHERE disbursement_method NOT IN ('BANK', 'CASH', 'WALLET', 'CASH DELIVERY')
    UNION ALL
    SELECT 'stg_disbursements', 'status_group', list(status_group) FROM stg_disbursements
    WHERE status_group = 'UNMAPPED'
    UNION ALL
    SELECT 'stg_disbursements', 'destination_country_code', list(destination_country_code)
    FROM stg_disbursements WHERE destination_country_code NOT IN (SELECT code FROM countries)
    UNION ALL
    SELECT 'stg_receipts', 'destination_country_code', list(destination_country_code)
    FROM stg_receipts WHERE destination_country_code NOT IN (SELECT code FROM countries)
    UNION ALL
    SELECT 'stg_disbursements', 'destination_currency', list(destination_currency)
    FROM stg_disbursements WHERE destination_currency NOT IN (SELECT code FROM currencies)
    UNION ALL
    SELECT 'stg_receipts', 'destination_currency', list(destination_currency)
    FROM stg_receipts WHERE destination_currency NOT IN (SELECT code FROM currencies)
    UNION ALL
    SELECT 'trf_transfers', 'amount_mismatch_type', list(amount_mismatch_type) FROM trf_transfers
    WHERE amount_mismatch_type
        NOT IN ('FEE_NOT_RECORDED', 'RECEIPT_HIGHER', 'NEGATIVE_OR_ZERO_AMOUNT', 'OTHER')
    UNION ALL
    SELECT 'dim_corridor', 'country_name', list(country_name) FROM dim_corridor
    WHERE country_name = 'Unknown'
    UNION ALL
    SELECT 'dim_payment_status', 'failure_category', list(failure_category)
    FROM dim_payment_status WHERE failure_category = 'OTHER'
    UNION ALL
    SELECT 'dim_disbursement_status', 'status_group', list(status_group)
    FROM dim_disbursement_status WHERE status_group = 'UNMAPPED'
)
SELECT model, column_name, if(model LIKE 'dim%', 'warn', 'error') AS severity,
    ifnull(len(list_distinct(found)), 0) AS failures, ifnull(len(found), 0) AS failing_rows,
    if(failures = 0, 'PASS', upper(severity)) AS status
FROM unlisted
