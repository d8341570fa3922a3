SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS tag
FROM (SELECT DISTINCT id, tags FROM posts WHERE tags IS NOT NULL)
