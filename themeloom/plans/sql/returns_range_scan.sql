SELECT trade_date, symbol, pct_chg FROM stock_returns WHERE year(trade_date) = 2023
