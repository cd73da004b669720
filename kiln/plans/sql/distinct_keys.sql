-- Rows and distinct non-NULL Ids per site and delivered table, counted exactly; 0 for tables without rows.
WITH l AS (
  SELECT site, lower(regexp_replace(file, '\.xml$', '')) AS table_name, line,
         regexp_matches(line, '^\s*<row\s.*/>\s*$') AS is_row
  FROM qa_xml_lines
  WHERE file IN ('Users.xml', 'Posts.xml', 'Comments.xml', 'Votes.xml', 'Badges.xml', 'Tags.xml',
                 'PostLinks.xml', 'PostHistory.xml'))
SELECT site, table_name, CAST(count(*) FILTER (is_row) AS BIGINT) AS rows,
       CAST(count(DISTINCT TRY_CAST(NULLIF(regexp_extract(line, '\sId="([^"]*)"', 1), '') AS INTEGER))
            FILTER (is_row) AS BIGINT) AS distinct_ids
FROM l GROUP BY site, table_name
