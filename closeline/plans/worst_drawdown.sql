-- uses: drawdown
WITH d AS (SELECT * FROM drawdown WHERE drawdown IS NOT NULL),
     m AS (SELECT ticker, min(drawdown) AS max_drawdown FROM d GROUP BY ticker)
SELECT m.ticker, m.max_drawdown, max(d.trade_date) AS trough_date
FROM m JOIN d ON d.ticker = m.ticker AND d.drawdown = m.max_drawdown
GROUP BY m.ticker, m.max_drawdown
