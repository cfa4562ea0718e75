-- uses: basket_to_long
SELECT trade_date,
       max(close_price) FILTER (WHERE ticker = 'QVX') AS qvx,
       max(close_price) FILTER (WHERE ticker = 'MRB') AS mrb,
       max(close_price) FILTER (WHERE ticker = 'TDL') AS tdl,
       max(close_price) FILTER (WHERE ticker = 'KLV.B') AS klv_b,
       max(close_price) FILTER (WHERE ticker = 'ZOR') AS zor,
       max(close_price) FILTER (WHERE ticker = 'PXA') AS pxa,
       max(close_price) FILTER (WHERE ticker = 'NEF') AS nef,
       max(close_price) FILTER (WHERE ticker = 'ULM') AS ulm,
       max(close_price) FILTER (WHERE ticker = 'GRD') AS grd,
       max(close_price) FILTER (WHERE ticker = 'HIK') AS hik,
       max(close_price) FILTER (WHERE ticker = 'SOV') AS sov,
       max(close_price) FILTER (WHERE ticker = 'VRN') AS vrn
FROM basket_to_long
GROUP BY trade_date
