-- The first Posts row per (site, Id) in file order; rows with a NULL Id all kept.
WITH rows AS (
  SELECT site, line_no, line,
    TRY_CAST(NULLIF(regexp_extract(line, '\sId="([^"]*)"', 1), '') AS INTEGER) AS Id
  FROM qa_xml_lines WHERE file = 'Posts.xml' AND regexp_matches(line, '^\s*<row\s.*/>\s*$'))
SELECT site, Id, line_no,
  TRY_CAST(NULLIF(regexp_extract(line, '\sOwnerUserId="([^"]*)"', 1), '') AS INTEGER) AS OwnerUserId,
  CASE WHEN regexp_matches(line, '\sTitle="') THEN
    replace(replace(replace(replace(replace(replace(regexp_extract(line, '\sTitle="([^"]*)"', 1),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#xA;', chr(10)), '&amp;', '&') END AS Title
FROM rows QUALIFY Id IS NULL OR row_number() OVER (PARTITION BY site, Id ORDER BY line_no) = 1
