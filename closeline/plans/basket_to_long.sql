SELECT quote_date AS trade_date,
       replace(upper(col), '_', '.') AS ticker,
       round_even(CASE WHEN isnan(v) THEN NULL ELSE v END * 10000, 0) / 10000 + 0.0 AS close_price
FROM basket_closes
UNPIVOT INCLUDE NULLS (v FOR col IN (qvx, mrb, tdl, klv_b, zor, pxa, nef, ulm, grd, hik, sov, vrn))
