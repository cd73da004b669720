-- Id values occurring more than once, and NULL Ids, per site and declared table.
WITH r AS (
  SELECT site, lower(regexp_replace(file, '\.xml$', '')) AS table_name,
         TRY_CAST(NULLIF(regexp_extract(line, '\sId="([^"]*)"', 1), '') AS INTEGER) AS Id
  FROM qa_xml_lines WHERE regexp_matches(line, '^\s*<row\s.*/>\s*$')
    AND file IN ('Users.xml', 'Posts.xml', 'Comments.xml', 'Votes.xml', 'Badges.xml', 'Tags.xml',
                 'PostLinks.xml', 'PostHistory.xml'))
SELECT site, table_name, Id AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM r GROUP BY site, table_name, Id HAVING count(*) > 1 OR Id IS NULL
