-- uses: daily_returns
WITH u AS (SELECT symbol, min(exchange_code) AS exchange_code FROM instruments GROUP BY symbol HAVING count(*) = 1)
SELECT u.exchange_code, r.trade_date,
       count(*) FILTER (WHERE r.daily_return >= 0) AS gainers,
       count(*) FILTER (WHERE r.daily_return < 0) AS losers,
       round(sum(round(r.daily_return * 1000000, 0)::BIGINT) / count(*), 0) / 1000000 + 0.0 AS avg_return
FROM daily_returns r JOIN u ON u.symbol = r.ticker
WHERE r.daily_return IS NOT NULL
GROUP BY 1, 2
