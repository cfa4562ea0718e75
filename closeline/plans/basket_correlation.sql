-- uses: basket_to_long
WITH r AS (
    SELECT trade_date, ticker,
           round_even((close_price / NULLIF(lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1) * 1000000, 0) / 1000000 + 0.0
               AS daily_return
    FROM basket_to_long WHERE close_price IS NOT NULL
), rr AS (SELECT * FROM r WHERE daily_return IS NOT NULL),
   m AS (SELECT ticker, avg(daily_return) AS mu, stddev_pop(daily_return) AS sd FROM rr GROUP BY ticker),
   x AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, avg(a.daily_return * b.daily_return) AS exy
         FROM rr a JOIN rr b ON a.trade_date = b.trade_date AND a.ticker < b.ticker GROUP BY 1, 2)
SELECT x.ticker_a, x.ticker_b,
       round((x.exy - ma.mu * mb.mu) / NULLIF(ma.sd * mb.sd, 0) * 10000, 0) / 10000 + 0.0 AS correlation
FROM x JOIN m ma ON ma.ticker = x.ticker_a JOIN m mb ON mb.ticker = x.ticker_b
