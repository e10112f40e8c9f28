WITH v AS (SELECT name, CAST(count(*) AS BIGINT) AS occurrences FROM name_list GROUP BY name),
i AS (
  SELECT name, 'blank' AS issue, occurrences FROM v WHERE regexp_full_match(name, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
  UNION ALL SELECT name, 'edge_space', occurrences FROM v
    WHERE NOT regexp_full_match(name, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND regexp_matches(name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')
  UNION ALL SELECT name, 'byte_order_mark', occurrences FROM v WHERE contains(name, chr(65279))
  UNION ALL SELECT name, 'not_nfc', occurrences FROM v WHERE name <> nfc_normalize(name)
  UNION ALL SELECT name, 'repeated', occurrences FROM v WHERE occurrences > 1)
SELECT name, issue, occurrences,
       CASE WHEN issue = 'blank' THEN NULL
            ELSE regexp_replace(name, '^(?:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}])+|(?:[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}])+$', '', 'g') END AS trimmed
FROM i
