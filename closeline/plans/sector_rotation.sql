-- uses: monthly_returns
WITH s AS (
    SELECT symbol, any_value(sector) AS sector FROM instruments GROUP BY symbol HAVING count(*) = 1
), g AS (
    SELECT year_month, sector, count(*) AS tickers,
           round(sum(round(compound_monthly_return * 1000000, 0)::BIGINT) / count(*), 0) / 1000000 + 0.0 AS sector_return
    FROM monthly_returns JOIN s ON s.symbol = ticker
    WHERE compound_monthly_return IS NOT NULL AND sector IS NOT NULL
    GROUP BY year_month, sector
)
SELECT year_month, sector, rank() OVER (PARTITION BY year_month ORDER BY sector_return DESC) AS rank, sector_return, tickers
FROM g
