-- Old prices from deliveries before the cutoff, new ones from all; list inserts and changes.
WITH q AS (
    SELECT quote_date, symbol, received_at, CASE WHEN isnan(close) THEN NULL ELSE close END AS c FROM daily_quotes
), old AS (
    SELECT quote_date AS trade_date, symbol AS ticker,
           round_even(arg_max_null(c, (received_at, c IS NOT NULL, coalesce(c, 0))) * 10000, 0) / 10000 + 0.0 AS close_price
    FROM q WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' GROUP BY 1, 2
), new AS (
    SELECT quote_date AS trade_date, symbol AS ticker,
           round_even(arg_max_null(c, (received_at, c IS NOT NULL, coalesce(c, 0))) * 10000, 0) / 10000 + 0.0 AS close_price
    FROM q GROUP BY 1, 2
)
SELECT n.trade_date, n.ticker,
       CASE WHEN o.ticker IS NULL THEN 'insert' ELSE 'update' END AS action,
       o.close_price AS old_close, n.close_price AS new_close
FROM new n LEFT JOIN old o ON o.trade_date = n.trade_date AND o.ticker = n.ticker
WHERE o.ticker IS NULL OR o.close_price IS DISTINCT FROM n.close_price
