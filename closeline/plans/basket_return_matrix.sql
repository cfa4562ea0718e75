-- uses: basket_to_long
WITH f AS (
    SELECT trade_date, ticker,
           last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
    FROM basket_to_long
), r AS (
    SELECT trade_date, ticker,
           round_even((filled / NULLIF(lag(filled) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1) * 1000000, 0) / 1000000 + 0.0
               AS daily_return
    FROM f
), w AS (
    SELECT trade_date,
       max(daily_return) FILTER (WHERE ticker = 'QVX') AS qvx,
       max(daily_return) FILTER (WHERE ticker = 'MRB') AS mrb,
       max(daily_return) FILTER (WHERE ticker = 'KLV.B') AS klv_b,
       max(daily_return) FILTER (WHERE ticker = 'PXA') AS pxa,
       max(daily_return) FILTER (WHERE ticker = 'NEF') AS nef,
       max(daily_return) FILTER (WHERE ticker = 'ULM') AS ulm,
       max(daily_return) FILTER (WHERE ticker = 'GRD') AS grd,
       max(daily_return) FILTER (WHERE ticker = 'HIK') AS hik
    FROM r
    GROUP BY trade_date
)
SELECT * FROM w WHERE qvx IS NOT NULL AND mrb IS NOT NULL AND klv_b IS NOT NULL AND pxa IS NOT NULL AND nef IS NOT NULL AND ulm IS NOT NULL AND grd IS NOT NULL AND hik IS NOT NULL
