SELECT * FROM build_transactions
