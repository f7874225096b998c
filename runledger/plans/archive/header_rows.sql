-- Both header tables, repeats included.
SELECT 'sql' AS protocol, * FROM sql_headers
UNION ALL BY NAME
SELECT 'xmla' AS protocol, * FROM xmla_headers
