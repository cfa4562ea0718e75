WITH s AS (
    SELECT symbol, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS canonical, count(*) AS rows
    FROM daily_quotes GROUP BY symbol
)
SELECT symbol, canonical, rows, count(*) OVER (PARTITION BY canonical) AS variants
FROM s
QUALIFY count(*) OVER (PARTITION BY canonical) > 1
