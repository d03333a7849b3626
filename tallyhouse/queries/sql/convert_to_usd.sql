SELECT * FROM conversions WHERE source <> 'ledger_entries'
