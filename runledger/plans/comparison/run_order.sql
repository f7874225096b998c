-- uses: header_rows
SELECT protocol, run_id, row_number() OVER (PARTITION BY protocol ORDER BY min(ts), run_id) AS place
FROM header_rows
GROUP BY protocol, run_id
