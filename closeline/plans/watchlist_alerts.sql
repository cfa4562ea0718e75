WITH entries AS (
    SELECT watchlist_id, symbol, min(added_at) AS added_at FROM watchlists GROUP BY ALL
), q AS (
    SELECT symbol, quote_date, received_at, max(CASE WHEN NOT isnan(close) THEN round_even(close * 10000, 0) / 10000 + 0.0 END) AS close
    FROM daily_quotes SEMI JOIN entries USING (symbol) GROUP BY ALL
), arrivals AS (
    SELECT DISTINCT symbol, received_at AS alerted_at
    FROM q JOIN (SELECT symbol, min(added_at) AS since FROM entries GROUP BY symbol) USING (symbol) WHERE received_at >= since
), known AS (
    SELECT symbol, alerted_at, quote_date, arg_max_null(close, received_at) AS close
    FROM arrivals JOIN q USING (symbol) WHERE received_at <= alerted_at GROUP BY ALL
), states AS (
    SELECT symbol, alerted_at, max(quote_date) AS trade_date, arg_max(close, quote_date) AS close_price, max(close) AS peak_price
    FROM known WHERE close IS NOT NULL GROUP BY ALL
), falls AS (
    SELECT *, round((close_price - peak_price) / NULLIF(peak_price, 0) * 1000000, 0) / 1000000 + 0.0 AS drawdown FROM states
)
SELECT watchlist_id, symbol, alerted_at, trade_date, close_price, peak_price, drawdown
FROM entries JOIN falls USING (symbol)
WHERE drawdown <= -0.2 AND alerted_at >= added_at
QUALIFY row_number() OVER (PARTITION BY watchlist_id, symbol ORDER BY alerted_at) = 1
