-- uses: parsed_lines
SELECT log_file, line_no, kind, ts, level, logger, source_line, message FROM parsed_lines
