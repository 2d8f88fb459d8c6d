-- same as: stock_ledger
