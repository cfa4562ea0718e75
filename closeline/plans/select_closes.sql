-- One close per (quote_date, symbol): latest delivery, then the largest non-null close.
SELECT quote_date AS trade_date,
       symbol AS ticker,
       round_even(arg_max_null(c, (received_at, c IS NOT NULL, coalesce(c, 0))) * 10000, 0) / 10000 + 0.0 AS close_price
FROM (
    SELECT quote_date, symbol, received_at,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM daily_quotes
)
GROUP BY quote_date, symbol
