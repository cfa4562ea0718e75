-- uses: select_closes, daily_returns
SELECT p.ticker,
       count(DISTINCT p.trade_date) AS price_rows,
       count(DISTINCT r.trade_date) AS return_rows,
       count(DISTINCT p.trade_date) - 1 - count(DISTINCT r.trade_date) AS missing
FROM select_closes p
LEFT JOIN daily_returns r ON r.ticker = p.ticker AND r.trade_date = p.trade_date
GROUP BY p.ticker
