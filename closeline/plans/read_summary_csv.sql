-- uses: summary_stats
SELECT * FROM summary_stats
