-- uses: cumulative_returns
SELECT ticker, max(trade_date) AS trade_date, arg_max(cumulative_return, trade_date) AS cumulative_return
FROM cumulative_returns
GROUP BY ticker
