-- uses: basket_return_matrix
SELECT trade_date, ticker, daily_return, CASE WHEN daily_return >= 0 THEN 'gain' ELSE 'loss' END AS direction
FROM (
SELECT trade_date, 'QVX' AS ticker, qvx AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'MRB' AS ticker, mrb AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'KLV.B' AS ticker, klv_b AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'PXA' AS ticker, pxa AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'NEF' AS ticker, nef AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'ULM' AS ticker, ulm AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'GRD' AS ticker, grd AS daily_return FROM basket_return_matrix
UNION ALL SELECT trade_date, 'HIK' AS ticker, hik AS daily_return FROM basket_return_matrix
)
