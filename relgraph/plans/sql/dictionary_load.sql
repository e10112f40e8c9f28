WITH names AS (
  SELECT DISTINCT name FROM name_list
  WHERE name IS NOT NULL AND NOT regexp_full_match(name, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*'))
SELECT name FROM names
