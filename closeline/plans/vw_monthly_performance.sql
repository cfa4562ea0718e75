-- uses: monthly_returns
SELECT year_month, ticker, compound_monthly_return FROM monthly_returns
