-- uses: header_rows
SELECT DISTINCT * FROM header_rows
