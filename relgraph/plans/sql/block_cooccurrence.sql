WITH names AS (
  SELECT DISTINCT name FROM name_list
  WHERE name IS NOT NULL AND NOT regexp_full_match(name, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')),
cur AS (
  SELECT file_name, line_no, coalesce(line, '') AS line, loaded_at, deliveries FROM (
    SELECT *, count(*) OVER (PARTITION BY file_name, line_no) AS deliveries,
           row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC) AS rn
    FROM corpus_lines)
  WHERE rn = 1),
pieces AS MATERIALIZED (
  SELECT file_name, line_no, unnest(p) AS name, generate_subscripts(p, 1) - 1 AS pos
  FROM (SELECT file_name, line_no, string_split(line, ' ') AS p FROM cur)),
tm AS MATERIALIZED (
  SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, name FROM pieces JOIN names USING (name)),
ctx AS MATERIALIZED (SELECT DISTINCT (file_name, CAST(floor(line_no / 5) AS BIGINT)) AS c, name FROM tm),
pc AS (SELECT a.name AS src, b.name AS dst, CAST(count(*) AS BIGINT) AS blocks
       FROM ctx a JOIN ctx b USING (c) WHERE a.name <> b.name GROUP BY 1, 2)
SELECT src, dst, blocks, blocks::DOUBLE / sum(blocks) OVER (PARTITION BY src) AS weight FROM pc
