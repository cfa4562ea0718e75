-- uses: drawdown
SELECT trade_date, ticker, drawdown FROM drawdown
