WITH g AS (
  SELECT file_name, line_no, loaded_at, count(*) AS n, bool_or(line IS NULL) AS null_text,
         max(loaded_at) OVER (PARTITION BY file_name, line_no) AS newest
  FROM corpus_lines GROUP BY file_name, line_no, loaded_at)
SELECT file_name, line_no, loaded_at,
       CASE WHEN null_text THEN 'null_text' WHEN loaded_at < newest THEN 'superseded' ELSE 'exact_copy' END AS reason,
       CAST(CASE WHEN null_text OR loaded_at < newest THEN n ELSE n - 1 END AS BIGINT) AS rows
FROM g WHERE null_text OR loaded_at < newest OR n > 1
