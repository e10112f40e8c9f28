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
m AS MATERIALIZED (SELECT DISTINCT file_name, line_no, name FROM tm),
pc AS MATERIALIZED (
  SELECT a.name AS src, b.name AS dst, CAST(count(*) AS BIGINT) AS cnt
  FROM m a JOIN m b USING (file_name, line_no) WHERE a.name <> b.name GROUP BY 1, 2),
w AS MATERIALIZED (
  SELECT src, dst, cnt, cnt::DOUBLE / sum(cnt) OVER (PARTITION BY src) AS weight FROM pc),
pl AS (SELECT file_name, line_no, count(DISTINCT name) AS d FROM tm GROUP BY 1, 2),
mentioned AS (SELECT DISTINCT name FROM tm),
vx AS (SELECT DISTINCT src AS name FROM w)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cur) AS lines,
       (SELECT CAST(count(*) AS BIGINT) FROM pl) AS mention_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM pl WHERE d >= 2) AS pair_lines,
       (SELECT CAST(count(*) AS BIGINT) FROM names) AS dictionary_names,
       (SELECT CAST(count(*) AS BIGINT) FROM mentioned) AS mentioned_names,
       (SELECT CAST(count(*) AS BIGINT) FROM vx) AS vertices,
       (SELECT CAST(count(*) AS BIGINT) FROM w) AS edges,
       (SELECT CAST(coalesce(max(c), 0) AS BIGINT) FROM (SELECT count(*) AS c FROM w GROUP BY src)) AS max_degree,
       (SELECT CAST(count(*) AS BIGINT) FROM mentioned WHERE name NOT IN (SELECT name FROM vx)) AS solitary_names
