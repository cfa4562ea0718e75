-- uses: select_closes
SELECT ticker, count(*) AS trading_days FROM select_closes GROUP BY ticker
