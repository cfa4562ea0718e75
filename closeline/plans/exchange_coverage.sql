-- uses: select_closes
WITH t AS (SELECT ticker, count(*) AS rows, min(trade_date) AS lo, max(trade_date) AS hi
           FROM select_closes WHERE close_price IS NOT NULL GROUP BY ticker),
     s AS (SELECT DISTINCT exchange_code, symbol FROM instruments)
SELECT e.exchange_code,
       (SELECT count(*) FROM instruments i WHERE i.exchange_code = e.exchange_code) AS listed,
       (SELECT count(*) FROM instruments i WHERE i.exchange_code = e.exchange_code
            AND i.symbol IN (SELECT ticker FROM t)) AS quoted,
       (SELECT coalesce(sum(t.rows), 0) FROM s JOIN t ON t.ticker = s.symbol WHERE s.exchange_code = e.exchange_code)::BIGINT AS price_rows,
       (SELECT min(t.lo) FROM s JOIN t ON t.ticker = s.symbol WHERE s.exchange_code = e.exchange_code) AS first_date,
       (SELECT max(t.hi) FROM s JOIN t ON t.ticker = s.symbol WHERE s.exchange_code = e.exchange_code) AS last_date
FROM exchanges e
