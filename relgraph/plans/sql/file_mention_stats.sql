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
l AS (SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
             CAST(count(*) FILTER (WHERE regexp_full_match(line, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS BIGINT) AS empty_lines,
             CAST(max(length(line)) AS BIGINT) AS max_line_chars,
             CAST(sum(deliveries) AS BIGINT) AS deliveries, max(loaded_at) AS last_loaded_at
      FROM cur GROUP BY file_name),
t AS (SELECT file_name, CAST(count(DISTINCT line_no) AS BIGINT) AS mention_lines, CAST(count(*) AS BIGINT) AS mentions,
             CAST(count(DISTINCT name) AS BIGINT) AS distinct_names FROM tm GROUP BY file_name)
SELECT l.file_name, lines, empty_lines, coalesce(mention_lines, 0) AS mention_lines, coalesce(mentions, 0) AS mentions,
       coalesce(distinct_names, 0) AS distinct_names, max_line_chars, deliveries, last_loaded_at
FROM l LEFT JOIN t USING (file_name)
