-- uses: select_closes
SELECT * FROM select_closes
