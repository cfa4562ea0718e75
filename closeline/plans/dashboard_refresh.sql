-- uses: cumulative_returns, latest_returns, rolling_volatility_30d, drawdown, monthly_returns, annual_matrix
SELECT 'vw_cumulative_returns' AS dataset, (SELECT count(*) FROM cumulative_returns) AS row_count
UNION ALL SELECT 'latest_returns', (SELECT count(*) FROM latest_returns)
UNION ALL SELECT 'rolling_volatility_30d', (SELECT count(*) FROM rolling_volatility_30d)
UNION ALL SELECT 'vw_drawdown', (SELECT count(*) FROM drawdown)
UNION ALL SELECT 'vw_monthly_performance', (SELECT count(*) FROM monthly_returns)
UNION ALL SELECT 'annual_matrix', (SELECT count(*) FROM annual_matrix)
