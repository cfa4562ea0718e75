-- uses: select_closes
-- Calendar = every date any ticker has; closes carried forward over gaps.
WITH cal AS (SELECT DISTINCT trade_date FROM select_closes),
     tk AS (SELECT DISTINCT ticker FROM select_closes),
     grid AS (
         SELECT c.trade_date, t.ticker, p.close_price
         FROM cal c CROSS JOIN tk t
         LEFT JOIN select_closes p ON p.trade_date = c.trade_date AND p.ticker = t.ticker
     ),
     filled AS (
         SELECT trade_date, ticker,
                last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
         FROM grid
     )
SELECT trade_date, ticker,
       round_even((f / NULLIF(lag(f) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1) * 1000000, 0) / 1000000 + 0.0
           AS daily_return
FROM filled
