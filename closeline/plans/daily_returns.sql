-- uses: select_closes
SELECT trade_date, ticker,
       round_even((close_price / NULLIF(lag(close_price) OVER w, 0) - 1) * 1000000, 0) / 1000000 + 0.0 AS daily_return
FROM select_closes
WHERE close_price IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
