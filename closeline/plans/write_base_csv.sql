-- uses: select_closes, daily_returns, summary_stats
SELECT 'stock_prices.csv' AS file_name, 'Date,Ticker,Close_Price' AS header, (SELECT count(*) FROM select_closes) AS row_count
UNION ALL SELECT 'stock_returns.csv', 'Date,Ticker,Daily_Return', (SELECT count(*) FROM daily_returns)
UNION ALL SELECT 'stock_summary.csv',
                 'Ticker,Start Date,End Date,Start Price ($),End Price ($),Total Return,Annual Volatility,Max Drawdown,Trading Days',
                 (SELECT count(*) FROM summary_stats)
