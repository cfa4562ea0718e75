-- uses: select_closes, basket_to_long
WITH closes AS (
    SELECT * FROM select_closes
    UNION ALL
    SELECT b.* FROM basket_to_long b ANTI JOIN select_closes s USING (trade_date, ticker)
), covered AS (
    SELECT DISTINCT watchlist_id, ticker, trade_date, close_price
    FROM closes JOIN watchlists ON symbol = ticker AND trade_date >= start_date AND (end_date IS NULL OR trade_date < end_date)
    WHERE close_price IS NOT NULL
), r AS (
    SELECT watchlist_id, trade_date,
           round_even((close_price / NULLIF(lag(close_price) OVER (PARTITION BY watchlist_id, ticker ORDER BY trade_date), 0) - 1)
                      * 1000000, 0) / 1000000 + 0.0 AS daily_return
    FROM covered
), p AS (
    SELECT watchlist_id, trade_date, count(*) AS tickers,
           round(sum(round(daily_return * 1000000, 0)::BIGINT) / count(*), 0) / 1000000 + 0.0 AS portfolio_return
    FROM r WHERE daily_return IS NOT NULL GROUP BY watchlist_id, trade_date
), c AS (
    SELECT *, round((product(CASE WHEN portfolio_return > -1 THEN 1 + portfolio_return END)
                     OVER (PARTITION BY watchlist_id ORDER BY trade_date) - 1) * 1000000, 0) / 1000000 + 0.0 AS cumulative_return
    FROM p
), k AS (
    SELECT *, 1 + cumulative_return AS v,
           greatest(1, max(1 + cumulative_return) OVER (PARTITION BY watchlist_id ORDER BY trade_date)) AS peak
    FROM c
)
SELECT watchlist_id, trade_date, tickers, portfolio_return, cumulative_return,
       round((v - peak) / peak * 1000000, 0) / 1000000 + 0.0 AS drawdown
FROM k
