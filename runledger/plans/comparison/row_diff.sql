-- uses: pair_sides
SELECT DISTINCT pair_id, d.model AS model_name, d.query_name, d.query_hash, d.status, d.session_id,
       d.rownumber, d.row_hash
FROM pair_sides JOIN sql_details d USING (run_id)
ANTI JOIN sql_details other ON other.run_id = other_run AND other.row_hash = d.row_hash
WHERE protocol = 'sql'
