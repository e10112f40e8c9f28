WITH m AS MATERIALIZED (
  SELECT DISTINCT l_orderkey AS o, CAST(l_partkey AS VARCHAR) AS name FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
pc AS (SELECT a.name AS src, b.name AS dst, CAST(count(*) AS BIGINT) AS cnt
       FROM m a JOIN m b USING (o) WHERE a.name <> b.name GROUP BY 1, 2)
SELECT src, dst, cnt, cnt::DOUBLE / sum(cnt) OVER (PARTITION BY src) AS weight FROM pc
