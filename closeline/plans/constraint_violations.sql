-- uses: daily_returns, summary_stats
WITH p AS (
    SELECT quote_date AS trade_date, symbol AS ticker,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close_price
    FROM daily_quotes
)
SELECT 'stock_prices' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE trade_date IS NULL OR ticker IS NULL) AS violations FROM p
UNION ALL SELECT 'stock_prices', 'null_price', count(*) FILTER (WHERE close_price IS NULL) FROM p
UNION ALL SELECT 'stock_prices', 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT trade_date, ticker FROM p)) FROM p
UNION ALL SELECT 'stock_prices', 'ticker_too_long', count(*) FILTER (WHERE length(ticker) > 10) FROM p
UNION ALL SELECT 'stock_prices', 'price_too_large', count(*) FILTER (WHERE abs(close_price) >= 1000000) FROM p
UNION ALL SELECT 'stock_returns', 'null_key', count(*) FILTER (WHERE trade_date IS NULL OR ticker IS NULL) FROM daily_returns
UNION ALL SELECT 'stock_returns', 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT trade_date, ticker FROM daily_returns)) FROM daily_returns
UNION ALL SELECT 'stock_returns', 'ticker_too_long', count(*) FILTER (WHERE length(ticker) > 10) FROM daily_returns
UNION ALL SELECT 'stock_returns', 'return_too_large', count(*) FILTER (WHERE abs(daily_return) >= 1000000) FROM daily_returns
UNION ALL SELECT 'portfolio_summary', 'duplicate_ticker', count(*) - count(DISTINCT ticker) FROM summary_stats
UNION ALL SELECT 'portfolio_summary', 'ticker_too_long', count(*) FILTER (WHERE length(ticker) > 10) FROM summary_stats
