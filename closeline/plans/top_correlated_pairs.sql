-- uses: daily_returns
WITH r AS (SELECT * FROM daily_returns WHERE daily_return IS NOT NULL),
     p AS (
         SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
                round(covar_pop(a.daily_return, b.daily_return)
                      / NULLIF(stddev_pop(a.daily_return) * stddev_pop(b.daily_return), 0) * 10000, 0) / 10000 + 0.0 AS correlation,
                count(*) AS shared_days
         FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
         GROUP BY 1, 2
     ),
     q AS (SELECT *, rank() OVER (ORDER BY correlation DESC) AS rk FROM p
           WHERE correlation IS NOT NULL AND shared_days >= 60)
SELECT rk AS rank, ticker_a, ticker_b, correlation, shared_days
FROM q
WHERE correlation >= (SELECT min(correlation) FROM (SELECT correlation FROM q ORDER BY correlation DESC LIMIT 20))
