-- uses: select_closes, basket_to_long, watchlist_portfolio
WITH b AS (
    SELECT watchlist_id, trade_date, portfolio_return,
           list_sort(list(portfolio_return) OVER (PARTITION BY watchlist_id ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING)) AS past
    FROM watchlist_portfolio
), v AS (
    SELECT watchlist_id, trade_date, portfolio_return, past[13] AS value_at_risk,
           round(list_sum(list_transform(past[1:13], lambda x: round(x * 1000000, 0)::BIGINT)) / 13, 0) / 1000000 + 0.0 AS expected_shortfall,
           portfolio_return < past[13] AS breach
    FROM b WHERE len(past) = 250
)
SELECT *, round(10000 * count(*) FILTER (breach) OVER w / count(*) OVER w, 0) / 10000 AS breach_rate
FROM v WINDOW w AS (PARTITION BY watchlist_id ORDER BY trade_date)
