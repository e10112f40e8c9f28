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
chapters AS (
  SELECT file_name, line_no, CAST(sum(CAST(regexp_matches(line, '^第[〇零一二三四五六七八九十百千0-9]+回') AS INTEGER))
    OVER (PARTITION BY file_name ORDER BY line_no) AS BIGINT) AS chapter
  FROM cur),
shared AS (
  SELECT file_name, chapter, a.name AS name_a, b.name AS name_b, CAST(count(*) AS BIGINT) AS cnt
  FROM m a JOIN m b USING (file_name, line_no) JOIN chapters USING (file_name, line_no) WHERE a.name < b.name GROUP BY ALL)
SELECT *, CAST(sum(cnt) OVER (PARTITION BY file_name, name_a, name_b ORDER BY chapter) AS BIGINT) AS total FROM shared
