-- uses: verdicts
SELECT * EXCLUDE (protocol) FROM verdicts WHERE protocol = 'sql'
