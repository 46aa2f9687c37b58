SELECT DISTINCT * FROM bank_transactions
