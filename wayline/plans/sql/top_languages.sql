WITH p AS (
  SELECT DISTINCT id, tags FROM posts
  WHERE tags IS NOT NULL
    AND creation_date BETWEEN TIMESTAMPTZ '2010-01-01 00:00:00+00' AND TIMESTAMPTZ '2021-01-01 00:00:00+00'),
pt AS (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS tag FROM p),
c AS (SELECT tag, count(*) AS count_posts FROM pt GROUP BY tag),
m AS (SELECT tag AS language, count_posts FROM c
      WHERE EXISTS (SELECT 1 FROM languages l WHERE contains(lower(l.name), c.tag)))
SELECT CAST(row_number() OVER (ORDER BY count_posts DESC, language COLLATE "C") AS INTEGER) AS rank, language, count_posts
FROM m ORDER BY rank LIMIT 10
