SELECT quote_date, days_late::INTEGER AS days_late, count(*) AS late_rows, count(DISTINCT symbol) AS late_symbols
FROM (
    SELECT quote_date, symbol,
           date_diff('day', quote_date, CAST(timezone('UTC', received_at) AS DATE)) AS days_late
    FROM daily_quotes
)
WHERE days_late >= 1
GROUP BY quote_date, days_late
