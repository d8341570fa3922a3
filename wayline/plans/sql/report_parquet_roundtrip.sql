WITH p AS (
  SELECT DISTINCT id, tags FROM posts
  WHERE tags IS NOT NULL
    AND creation_date BETWEEN TIMESTAMPTZ '2010-01-01 00:00:00+00' AND TIMESTAMPTZ '2021-01-01 00:00:00+00'),
pt AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS tag FROM p)
SELECT tag, count(*) AS count_posts FROM pt GROUP BY tag
