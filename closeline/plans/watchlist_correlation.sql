-- uses: select_closes
WITH e AS (SELECT DISTINCT watchlist_id, symbol, start_date, end_date FROM watchlists),
     wp AS (
         SELECT e.watchlist_id, p.ticker, p.trade_date, p.close_price
         FROM select_closes p JOIN e ON e.symbol = p.ticker
         WHERE p.trade_date >= e.start_date AND (e.end_date IS NULL OR p.trade_date < e.end_date)
           AND p.close_price IS NOT NULL
     ),
     r AS (
         SELECT watchlist_id, ticker, trade_date,
                round_even((close_price / NULLIF(lag(close_price) OVER (PARTITION BY watchlist_id, ticker ORDER BY trade_date), 0) - 1) * 1000000, 0) / 1000000 + 0.0
                    AS daily_return
         FROM wp
     ),
     rr AS (SELECT * FROM r WHERE daily_return IS NOT NULL)
SELECT a.watchlist_id, a.ticker AS ticker_a, b.ticker AS ticker_b,
       round(covar_pop(a.daily_return, b.daily_return)
             / NULLIF(stddev_pop(a.daily_return) * stddev_pop(b.daily_return), 0) * 10000, 0) / 10000 + 0.0 AS correlation
FROM rr a JOIN rr b ON a.watchlist_id = b.watchlist_id AND a.trade_date = b.trade_date AND a.ticker < b.ticker
GROUP BY 1, 2, 3
