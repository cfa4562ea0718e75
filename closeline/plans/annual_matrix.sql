-- uses: annual_returns
SELECT ticker,
       max(CASE WHEN yr = '2016' THEN annual_return END) AS y2016,
       max(CASE WHEN yr = '2017' THEN annual_return END) AS y2017,
       max(CASE WHEN yr = '2018' THEN annual_return END) AS y2018,
       max(CASE WHEN yr = '2019' THEN annual_return END) AS y2019,
       max(CASE WHEN yr = '2020' THEN annual_return END) AS y2020,
       max(CASE WHEN yr = '2021' THEN annual_return END) AS y2021,
       max(CASE WHEN yr = '2022' THEN annual_return END) AS y2022,
       max(CASE WHEN yr = '2023' THEN annual_return END) AS y2023,
       max(CASE WHEN yr = '2024' THEN annual_return END) AS y2024,
       max(CASE WHEN yr = '2025' THEN annual_return END) AS y2025,
       max(CASE WHEN yr = '2026' THEN annual_return END) AS y2026
FROM annual_returns
GROUP BY ticker
