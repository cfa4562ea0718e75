-- uses: summary_stats
SELECT ticker, rank() OVER (ORDER BY total_return DESC) AS rank, total_return, trading_days
FROM summary_stats
WHERE total_return IS NOT NULL
