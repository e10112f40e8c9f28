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
vtx AS MATERIALIZED (SELECT src AS id FROM w UNION SELECT dst FROM w),
r0 AS MATERIALIZED (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM w),
r1 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r0 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r2 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r1 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r3 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r2 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r4 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r3 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r5 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r4 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r6 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r5 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r7 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r6 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r8 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r7 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r9 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r8 p ON e.src = p.id GROUP BY 1) s
  USING (id)),
r10 AS MATERIALIZED (
  SELECT v.id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.t, 0.0::DOUBLE) AS rank
  FROM vtx v LEFT JOIN (
    SELECT e.dst AS id, sum(p.rank * e.weight) AS t FROM w e JOIN r9 p ON e.src = p.id GROUP BY 1) s
  USING (id))
SELECT id, rank, CAST(row_number() OVER (ORDER BY round(rank, 9) DESC, id) AS BIGINT) AS position FROM r10
