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
l0 AS MATERIALIZED (
  SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS label FROM (SELECT DISTINCT src AS id FROM w)),
l1 AS MATERIALIZED (
  SELECT v.id, coalesce(won.label, v.label) AS label FROM l0 v LEFT JOIN (
    SELECT src, label FROM (
      SELECT e.src, p.label, sum(e.cnt) AS vote FROM w e JOIN l0 p ON e.dst = p.id GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY vote DESC, label) = 1) won
  ON won.src = v.id),
l2 AS MATERIALIZED (
  SELECT v.id, coalesce(won.label, v.label) AS label FROM l1 v LEFT JOIN (
    SELECT src, label FROM (
      SELECT e.src, p.label, sum(e.cnt) AS vote FROM w e JOIN l1 p ON e.dst = p.id GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY vote DESC, label) = 1) won
  ON won.src = v.id),
l3 AS MATERIALIZED (
  SELECT v.id, coalesce(won.label, v.label) AS label FROM l2 v LEFT JOIN (
    SELECT src, label FROM (
      SELECT e.src, p.label, sum(e.cnt) AS vote FROM w e JOIN l2 p ON e.dst = p.id GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY vote DESC, label) = 1) won
  ON won.src = v.id),
l4 AS MATERIALIZED (
  SELECT v.id, coalesce(won.label, v.label) AS label FROM l3 v LEFT JOIN (
    SELECT src, label FROM (
      SELECT e.src, p.label, sum(e.cnt) AS vote FROM w e JOIN l3 p ON e.dst = p.id GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY vote DESC, label) = 1) won
  ON won.src = v.id),
l5 AS MATERIALIZED (
  SELECT v.id, coalesce(won.label, v.label) AS label FROM l4 v LEFT JOIN (
    SELECT src, label FROM (
      SELECT e.src, p.label, sum(e.cnt) AS vote FROM w e JOIN l4 p ON e.dst = p.id GROUP BY 1, 2)
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY vote DESC, label) = 1) won
  ON won.src = v.id),
deg AS (SELECT src AS id, CAST(count(*) AS BIGINT) AS degree FROM w GROUP BY src),
c AS (SELECT id, CAST(dense_rank() OVER (ORDER BY label) - 1 AS BIGINT) AS community FROM l5)
SELECT id, community, degree, CAST(row_number() OVER (ORDER BY community, degree DESC, id) AS BIGINT) AS position
FROM c JOIN deg USING (id)
