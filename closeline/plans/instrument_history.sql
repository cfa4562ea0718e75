WITH i AS (
    SELECT *, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS form FROM instruments
), q AS (
    SELECT *, CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
           upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS form
    FROM daily_quotes
), matched AS (
    SELECT quote_date, received_at, c,
           (SELECT CASE WHEN count(*) = 1 THEN any_value(instrument_id)
                        WHEN count(*) FILTER (i.exchange_code = q.exchange_code) = 1
                        THEN any_value(instrument_id) FILTER (i.exchange_code = q.exchange_code) END
            FROM i WHERE i.form = q.form) AS instrument_id
    FROM q
), closes AS (
    SELECT instrument_id, quote_date AS trade_date,
           round_even(arg_max_null(c, (received_at, c IS NOT NULL, coalesce(c, 0))) * 10000, 0) / 10000 + 0.0 AS close_price
    FROM matched WHERE instrument_id IS NOT NULL GROUP BY instrument_id, quote_date
)
SELECT instrument_id, trade_date, symbol, close_price,
       round_even((close_price / NULLIF(lag(close_price) OVER (PARTITION BY instrument_id ORDER BY trade_date), 0) - 1)
                  * 1000000, 0) / 1000000 + 0.0 AS daily_return
FROM closes JOIN instruments USING (instrument_id)
WHERE close_price IS NOT NULL
