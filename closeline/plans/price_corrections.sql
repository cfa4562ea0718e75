WITH q AS (
    SELECT quote_date, symbol, received_at, feed,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS c
    FROM daily_quotes
), k AS (
    SELECT quote_date, symbol,
           arg_min_null(c, (received_at, c IS NULL, -coalesce(c, 0))) AS first_raw,
           arg_max_null(c, (received_at, c IS NOT NULL, coalesce(c, 0))) AS kept_raw,
           arg_max_null(received_at, (received_at, c IS NOT NULL, coalesce(c, 0))) AS corrected_at,
           arg_max_null(feed, (received_at, c IS NOT NULL, coalesce(c, 0), feed)) AS feed
    FROM q
    GROUP BY quote_date, symbol
)
SELECT quote_date, symbol,
       round_even(first_raw * 10000, 0) / 10000 + 0.0 AS first_close,
       round_even(kept_raw * 10000, 0) / 10000 + 0.0 AS kept_close,
       corrected_at, feed
FROM k
WHERE (round_even(first_raw * 10000, 0) / 10000) IS DISTINCT FROM (round_even(kept_raw * 10000, 0) / 10000)
