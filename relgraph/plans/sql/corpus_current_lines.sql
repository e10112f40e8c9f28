WITH cur AS (
  SELECT file_name, line_no, coalesce(line, '') AS line, loaded_at, deliveries FROM (
    SELECT *, count(*) OVER (PARTITION BY file_name, line_no) AS deliveries,
           row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC) AS rn
    FROM corpus_lines)
  WHERE rn = 1)
SELECT file_name, line_no, line, loaded_at, CAST(deliveries AS BIGINT) AS deliveries FROM cur
