-- uses: select_closes
WITH cal AS (SELECT DISTINCT trade_date FROM select_closes),
     tk AS (SELECT DISTINCT ticker FROM select_closes),
     grid AS (
         SELECT c.trade_date, t.ticker, p.close_price
         FROM cal c CROSS JOIN tk t
         LEFT JOIN select_closes p ON p.trade_date = c.trade_date AND p.ticker = t.ticker
     )
SELECT trade_date, ticker,
       round_even((close_price / NULLIF(lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1) * 1000000, 0) / 1000000 + 0.0
           AS daily_return
FROM grid
