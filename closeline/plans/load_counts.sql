-- uses: select_closes, daily_returns, summary_stats
SELECT 'stock_prices' AS table_name, count(*) AS row_count FROM select_closes
UNION ALL SELECT 'stock_returns', count(*) FROM daily_returns
UNION ALL SELECT 'portfolio_summary', count(*) FROM summary_stats
