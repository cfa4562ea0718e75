-- uses: daily_returns
WITH s AS (SELECT symbol, min(sector) AS sector FROM instruments GROUP BY symbol
           HAVING count(*) = 1 AND min(sector) IS NOT NULL)
SELECT s.sector, r.trade_date, count(*) AS tickers,
       count(*) FILTER (WHERE r.daily_return >= 0) AS gainers,
       count(*) FILTER (WHERE r.daily_return < 0) AS losers,
       round(sum(round(r.daily_return * 1000000, 0)::BIGINT) / count(*), 0) / 1000000 + 0.0 AS avg_return
FROM daily_returns r JOIN s ON s.symbol = r.ticker
WHERE r.daily_return IS NOT NULL
GROUP BY 1, 2
