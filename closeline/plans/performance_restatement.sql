-- uses: monthly_returns
-- Each month is computed anew from what had been received when it ended.
WITH months AS (SELECT DISTINCT date_trunc('month', quote_date)::DATE AS m FROM daily_quotes),
known AS (
    SELECT m, quote_date AS trade_date, symbol AS ticker,
           round_even(arg_max_null(c, (received_at, c IS NOT NULL, coalesce(c, 0))) * 10000, 0) / 10000 + 0.0 AS p
    FROM months JOIN (SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM daily_quotes)
         ON (received_at AT TIME ZONE 'UTC') < m + INTERVAL 1 MONTH AND quote_date < m + INTERVAL 1 MONTH
    GROUP BY m, quote_date, symbol
), r AS (
    SELECT m, ticker, trade_date,
           round_even((p / NULLIF(lag(p) OVER (PARTITION BY m, ticker ORDER BY trade_date), 0) - 1) * 1000000, 0) / 1000000 + 0.0 AS r
    FROM known WHERE p IS NOT NULL
), published AS (
    SELECT strftime(m, '%Y-%m') AS year_month, ticker,
           round((product(CASE WHEN r > -1 THEN 1 + r END) - 1) * 1000000, 0) / 1000000 + 0.0 AS published_return
    FROM r WHERE r IS NOT NULL AND trade_date >= m GROUP BY m, ticker
), final AS (SELECT year_month, ticker, compound_monthly_return AS final_return FROM monthly_returns)
SELECT year_month, ticker, published_return, final_return,
       round((final_return - published_return) * 1000000, 0) / 1000000 + 0.0 AS difference
FROM published FULL JOIN final USING (year_month, ticker)
WHERE published_return IS DISTINCT FROM final_return
