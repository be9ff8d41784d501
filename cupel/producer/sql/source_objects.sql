-- Every line with `object`: its text if that is one JSON object which repeats no member name.
SELECT *, CASE WHEN try(json_type(line_text) = 'OBJECT'
                        AND len(json_keys(line_text)) = list_unique(json_keys(line_text)))
               THEN line_text END AS object
FROM source_lines
