WITH lines AS MATERIALIZED (
  SELECT doc_id, generate_subscripts(ls, 1) - 1 AS line_no, unnest(ls) AS line
  FROM (SELECT doc_id, string_split(text, chr(10)) AS ls FROM documents WHERE text IS NOT NULL)),
tok AS MATERIALIZED (SELECT doc_id, line_no, unnest(string_split(line, ' ')) AS name FROM lines),
dict AS (SELECT name FROM tok WHERE regexp_full_match(name, '[A-Z][a-z]{3,}')
         GROUP BY name ORDER BY count(DISTINCT doc_id) DESC, name LIMIT 300),
m AS MATERIALIZED (SELECT DISTINCT doc_id, line_no, name FROM tok JOIN dict USING (name)),
c AS (SELECT a.name AS src, b.name AS dst, CAST(count(*) AS BIGINT) AS cnt
      FROM m a JOIN m b USING (doc_id, line_no) WHERE a.name <> b.name GROUP BY 1, 2)
SELECT src, dst, cnt, cnt::DOUBLE / sum(cnt) OVER (PARTITION BY src) AS weight FROM c
