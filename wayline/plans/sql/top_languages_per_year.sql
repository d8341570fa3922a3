WITH p AS (
  SELECT DISTINCT id, tags, CAST(year(creation_date) AS INTEGER) AS year FROM posts
  WHERE tags IS NOT NULL AND year(creation_date) BETWEEN 2010 AND 2020),
pt AS (SELECT DISTINCT id, year, unnest(regexp_extract_all(tags, '<([^>]*)>', 1)) AS tag FROM p),
c AS (SELECT year, tag, count(*) AS count_posts FROM pt GROUP BY year, tag),
m AS (SELECT * FROM c WHERE EXISTS (SELECT 1 FROM languages l WHERE contains(lower(l.name), c.tag))),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY count_posts DESC, tag COLLATE "C") AS INTEGER) AS rank,
             tag AS language, count_posts FROM m)
SELECT * FROM r WHERE rank <= 10
