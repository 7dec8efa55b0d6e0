-- Every cell of every non-empty line of the wide files.
WITH lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS lines FROM download_files)
)
SELECT file_id, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS column_no
FROM (SELECT file_id, line_no, string_split(line, ',') AS cells FROM lines WHERE line <> '')
