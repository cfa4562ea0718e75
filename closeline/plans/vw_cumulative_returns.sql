-- uses: cumulative_returns
SELECT trade_date, ticker, cumulative_return FROM cumulative_returns
