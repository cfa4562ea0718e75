SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start, feed,
       count(*) AS rows,
       count(*) FILTER (WHERE quote_date < CAST(timezone('UTC', received_at) AS DATE)) AS late_rows,
       count(DISTINCT symbol) AS distinct_symbols
FROM daily_quotes
GROUP BY 1, 2
