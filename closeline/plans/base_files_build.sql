-- uses: select_closes, daily_returns, summary_stats
SELECT 'stock_prices' AS output_name, (SELECT count(*) FROM select_closes) AS row_count
UNION ALL SELECT 'stock_returns', (SELECT count(*) FROM daily_returns)
UNION ALL SELECT 'stock_summary', (SELECT count(*) FROM summary_stats)
