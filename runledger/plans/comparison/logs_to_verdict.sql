-- The verdicts, with the logged records standing in for the archive.
-- uses: log_records
-- uses: logged_sql_headers AS sql_headers, logged_sql_details AS sql_details
-- uses: logged_xmla_headers AS xmla_headers, logged_xmla_responses AS xmla_responses
-- uses: verdicts
SELECT verdicts.*
FROM verdicts
JOIN run_pairs p USING (pair_id)
SEMI JOIN log_records a ON a.protocol = p.protocol AND a.run_id = run_a
SEMI JOIN log_records b ON b.protocol = p.protocol AND b.run_id = run_b
