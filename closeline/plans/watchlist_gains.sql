-- uses: select_closes, basket_to_long
WITH closes AS (
    SELECT * FROM select_closes
    UNION ALL
    SELECT b.* FROM basket_to_long b ANTI JOIN select_closes s USING (trade_date, ticker)
), e AS (SELECT DISTINCT watchlist_id, symbol, added_at FROM watchlists),
before AS (
    SELECT watchlist_id, symbol, added_at, max(trade_date) AS entry_date, arg_max(close_price, trade_date) AS entry_close
    FROM e JOIN closes ON ticker = symbol AND close_price IS NOT NULL AND trade_date < (added_at AT TIME ZONE 'UTC')::DATE
    GROUP BY ALL
), latest AS (
    SELECT ticker, max(trade_date) AS latest_date, arg_max(close_price, trade_date) AS latest_close
    FROM closes WHERE close_price IS NOT NULL GROUP BY ticker
)
SELECT e.watchlist_id, e.symbol, e.added_at, entry_date, entry_close, latest_date, latest_close,
       round_even((latest_close - entry_close) / NULLIF(entry_close, 0) * 10000, 0) / 10000 + 0.0 AS gain
FROM e LEFT JOIN before USING (watchlist_id, symbol, added_at) LEFT JOIN latest ON ticker = e.symbol
