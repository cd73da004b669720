-- Per site: questions, answers, answered questions and questions with an accepted answer,
-- over Posts rows reduced to the first row per (site, Id) in file order.
WITH rows AS (
  SELECT site, line_no,
    TRY_CAST(NULLIF(regexp_extract(line, '\sId="([^"]*)"', 1), '') AS INTEGER) AS Id,
    TRY_CAST(NULLIF(regexp_extract(line, '\sPostTypeId="([^"]*)"', 1), '') AS INTEGER) AS PostTypeId,
    TRY_CAST(NULLIF(regexp_extract(line, '\sParentId="([^"]*)"', 1), '') AS INTEGER) AS ParentId,
    TRY_CAST(NULLIF(regexp_extract(line, '\sAcceptedAnswerId="([^"]*)"', 1), '') AS INTEGER) AS AcceptedAnswerId
  FROM qa_xml_lines WHERE file = 'Posts.xml' AND regexp_matches(line, '^\s*<row\s.*/>\s*$')),
posts AS (SELECT * FROM rows QUALIFY Id IS NULL OR row_number() OVER (PARTITION BY site, Id ORDER BY line_no) = 1)
SELECT s.site,
  CAST((SELECT count(*) FROM posts p WHERE p.site = s.site AND p.PostTypeId = 1) AS BIGINT) AS questions,
  CAST((SELECT count(*) FROM posts p WHERE p.site = s.site AND p.PostTypeId = 2) AS BIGINT) AS answers,
  CAST((SELECT count(*) FROM posts q WHERE q.site = s.site AND q.PostTypeId = 1 AND EXISTS (
      SELECT 1 FROM posts a WHERE a.site = q.site AND a.PostTypeId = 2 AND a.ParentId = q.Id)) AS BIGINT) AS answered,
  CAST((SELECT count(*) FROM posts q WHERE q.site = s.site AND q.PostTypeId = 1 AND EXISTS (
      SELECT 1 FROM posts a WHERE a.site = q.site AND a.PostTypeId = 2 AND a.Id = q.AcceptedAnswerId
        AND a.ParentId = q.Id)) AS BIGINT) AS accepted
FROM (SELECT DISTINCT site FROM qa_xml_lines) s
