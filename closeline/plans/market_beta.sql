-- uses: daily_returns
WITH r AS (SELECT * FROM daily_returns WHERE daily_return IS NOT NULL),
     m AS (SELECT trade_date, sum(round(daily_return * 1000000, 0)::BIGINT) / count(*) / 1000000 AS market_return
           FROM r GROUP BY trade_date),
     g AS (
         SELECT r.ticker, count(*) AS shared_days,
                covar_pop(r.daily_return, m.market_return) AS cov,
                var_pop(m.market_return) AS var_m,
                stddev_pop(r.daily_return) AS sd_r,
                stddev_pop(m.market_return) AS sd_m
         FROM r JOIN m USING (trade_date)
         GROUP BY r.ticker
     )
SELECT ticker, shared_days,
       round(CASE WHEN var_m > 0 THEN cov / var_m END * 10000, 0) / 10000 + 0.0 AS beta,
       round(CASE WHEN sd_r > 0 AND sd_m > 0 THEN cov / (sd_r * sd_m) END * 10000, 0) / 10000 + 0.0 AS correlation
FROM g
