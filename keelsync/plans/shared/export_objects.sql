-- Each export line with its JSON object, or null if it is not one.
SELECT *, CASE WHEN try(json_type(line_text)) = 'OBJECT' THEN line_text END AS object
FROM export_lines
