SELECT *, CASE WHEN close IS NULL THEN 'null_close'
               WHEN isnan(close) THEN 'nan_close'
               WHEN close <= 0 THEN 'nonpositive_close' END AS reason
FROM daily_quotes
WHERE close IS NULL OR isnan(close) OR close <= 0
