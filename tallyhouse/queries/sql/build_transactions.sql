SELECT txn_id, account_id, customer_id, date, hour, txn_type, amount, amount_usd, currency, channel, status,
       fraud_flag, fraud_reason
FROM transaction_details
