-- uses: summary_stats
WITH i AS (SELECT symbol, arg_min((instrument_id, exchange_code, sector, currency), instrument_id) AS x
           FROM instruments GROUP BY symbol)
SELECT s.ticker, i.x[1] AS instrument_id, i.x[2] AS exchange_code, i.x[3] AS sector, i.x[4] AS currency,
       s.total_return, s.annual_vol, s.max_drawdown, s.trading_days
FROM summary_stats s LEFT JOIN i ON i.symbol = s.ticker
