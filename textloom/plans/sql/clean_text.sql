-- Each distinct comment with line feeds, carriage returns, colons and
-- backslashes deleted.
SELECT _id, replace(replace(replace(replace(content, chr(10), ''), chr(13), ''), ':', ''), chr(92), '') AS text
FROM (SELECT DISTINCT ON (_id) _id, content FROM comments)
