SELECT line_id, reason, line_text FROM {{converted_lines}} WHERE reason IS NOT NULL
