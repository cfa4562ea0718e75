-- uses: drawdown
WITH d AS (
    SELECT *, sum(CASE WHEN close_price >= peak_price THEN 1 ELSE 0 END)
               OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
    FROM drawdown WHERE drawdown IS NOT NULL
), e AS (
    SELECT ticker, episode, min(trade_date) AS peak_date,
           arg_min(peak_price, trade_date) AS peak_price,
           min(drawdown) AS max_drawdown,
           count(*) FILTER (WHERE close_price < peak_price) AS days_below
    FROM d GROUP BY ticker, episode
), t AS (
    SELECT d.ticker, d.episode, max(d.trade_date) AS trough_date
    FROM d JOIN e ON d.ticker = e.ticker AND d.episode = e.episode AND d.drawdown = e.max_drawdown
    GROUP BY d.ticker, d.episode
)
SELECT e.ticker, e.peak_date, e.peak_price, t.trough_date, e.max_drawdown,
       lead(e.peak_date) OVER (PARTITION BY e.ticker ORDER BY e.episode) AS recovery_date,
       e.days_below
FROM e JOIN t ON t.ticker = e.ticker AND t.episode = e.episode
QUALIFY e.days_below > 0
