-- uses: summary_stats
SELECT ticker, rank() OVER (ORDER BY annual_vol DESC) AS rank, annual_vol, total_return,
       round(total_return / NULLIF(annual_vol, 0) * 10000, 0) / 10000 + 0.0 AS return_per_vol
FROM summary_stats
WHERE annual_vol IS NOT NULL
