SELECT trade_date, close_price FROM market_closes WHERE NOT isnan(close_price)
