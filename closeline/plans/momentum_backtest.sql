-- uses: monthly_returns
WITH m AS (
    SELECT (year_month || '-01')::DATE AS month, ticker, compound_monthly_return AS r FROM monthly_returns
), candidates AS (
    SELECT t.month, p.ticker, round((product(1 + p.r ORDER BY p.month) - 1) * 1000000, 0) / 1000000 + 0.0 AS past_return
    FROM (SELECT DISTINCT month FROM m) t
    JOIN m p ON p.month < t.month AND p.month >= t.month - INTERVAL 12 MONTH AND p.r IS NOT NULL
    GROUP BY t.month, p.ticker HAVING count(*) = 12
), placed AS (
    SELECT month, ticker, 1 + 5 * (row_number() OVER (PARTITION BY month ORDER BY past_return, ticker) - 1) // count(*) OVER (PARTITION BY month) AS quintile
    FROM candidates
), q AS (
    SELECT month, quintile, count(*) AS tickers,
           round(sum(round(r * 1000000, 0)::BIGINT) / count(r), 0) / 1000000 + 0.0 AS quintile_return
    FROM placed LEFT JOIN m USING (month, ticker) GROUP BY month, quintile
)
SELECT strftime(month, '%Y-%m') AS year_month, quintile, tickers, quintile_return,
       round((product(CASE WHEN quintile_return > -1 THEN 1 + quintile_return END) OVER (PARTITION BY quintile ORDER BY month) - 1) * 1000000, 0) / 1000000 + 0.0
           AS cumulative_return
FROM q
