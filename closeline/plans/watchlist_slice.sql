-- uses: cumulative_returns
SELECT w.watchlist_id, c.trade_date, c.ticker, c.cumulative_return
FROM (SELECT DISTINCT watchlist_id, symbol FROM watchlists) w
JOIN cumulative_returns c ON c.ticker = w.symbol
