-- uses: drawdown
SELECT * FROM drawdown
