SELECT k.quote_date, k.symbol, k.deliveries, k.deliveries - k.distinct_rows AS exact_repeats,
       k.distinct_closes, k.first_received, k.last_received
FROM (
    SELECT quote_date, symbol, count(*) AS deliveries,
           count(DISTINCT (exchange_code, open, high, low, close, volume, feed, received_at)) AS distinct_rows,
           count(DISTINCT CASE WHEN isnan(close) THEN NULL ELSE close END) AS distinct_closes,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM daily_quotes
    GROUP BY quote_date, symbol
) k
WHERE k.deliveries > 1
