-- uses: judged_lines
SELECT line_id, file_name, outcome FROM judged_lines
