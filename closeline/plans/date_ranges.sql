-- uses: select_closes
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM select_closes GROUP BY ticker
