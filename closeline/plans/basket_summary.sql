-- uses: basket_to_long
WITH p AS (
    SELECT ticker, trade_date, close_price,
           close_price / NULLIF(lag(close_price) OVER w, 0) - 1 AS ret,
           (close_price - max(close_price) OVER r) / NULLIF(max(close_price) OVER r, 0) AS dd
    FROM basket_to_long
    WHERE close_price IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date),
           r AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
    SELECT ticker, min(trade_date) AS start_date, max(trade_date) AS end_date,
           arg_min(close_price, trade_date) AS first_close, arg_max(close_price, trade_date) AS last_close,
           stddev_samp(ret) AS sd, min(dd) AS worst, count(*) AS trading_days
    FROM p GROUP BY ticker
)
SELECT ticker, start_date, end_date,
       round_even(first_close * 100, 0) / 100 + 0.0 AS start_price,
       round_even(last_close * 100, 0) / 100 + 0.0 AS end_price,
       round_even((last_close - first_close) / NULLIF(first_close, 0) * 10000, 0) / 10000 + 0.0 AS total_return,
       round_even(sd * sqrt(252) * 10000, 0) / 10000 + 0.0 AS annual_vol,
       round_even(coalesce(worst, 0) * 10000, 0) / 10000 + 0.0 AS max_drawdown,
       trading_days
FROM g
