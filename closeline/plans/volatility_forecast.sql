-- uses: monthly_returns
WITH m AS (
    SELECT (year_month || '-01')::DATE AS month, ticker, trading_days, monthly_vol_annualised AS vol FROM monthly_returns
), f AS (
    SELECT month + INTERVAL 1 MONTH AS month, ticker,
           (SELECT median(vol) FROM m p WHERE p.ticker = m.ticker AND p.trading_days >= 15
                AND p.month <= m.month AND p.month > m.month - INTERVAL 24 MONTH) AS expected
    FROM m WHERE trading_days >= 15
)
SELECT strftime(f.month, '%Y-%m') AS year_month, f.ticker, round(expected * 1000000, 0) / 1000000 AS forecast_vol, vol AS actual_vol
FROM f LEFT JOIN m USING (month, ticker)
