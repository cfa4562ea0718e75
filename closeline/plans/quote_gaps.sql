-- uses: select_closes
WITH cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n
             FROM (SELECT DISTINCT trade_date FROM select_closes)),
     tk AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi
            FROM select_closes WHERE close_price IS NOT NULL GROUP BY ticker),
     miss AS (
         SELECT t.ticker, c.trade_date, c.n
         FROM tk t JOIN cal c ON c.trade_date > t.lo AND c.trade_date < t.hi
         WHERE NOT EXISTS (SELECT 1 FROM select_closes p
                           WHERE p.ticker = t.ticker AND p.trade_date = c.trade_date AND p.close_price IS NOT NULL)
     ),
     runs AS (SELECT ticker, trade_date, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS grp FROM miss)
SELECT g.ticker, g.gap_start, g.gap_end, g.gap_days,
       (SELECT max(p.trade_date) FROM select_closes p
        WHERE p.ticker = g.ticker AND p.close_price IS NOT NULL AND p.trade_date < g.gap_start) AS prev_date
FROM (SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS gap_days
      FROM runs GROUP BY ticker, grp) g
