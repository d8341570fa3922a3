WITH p AS (
  SELECT DISTINCT id, tags FROM posts
  WHERE tags IS NOT NULL
    AND creation_date BETWEEN TIMESTAMPTZ '2010-01-01 00:00:00+00' AND TIMESTAMPTZ '2021-01-01 00:00:00+00'),
pt AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(tags, '<([^>]*)>', 1))) AS language FROM p),
names AS (SELECT DISTINCT trim(lower(name), ' ') AS language FROM languages)
SELECT language, count(DISTINCT id) AS count_posts FROM pt WHERE language IN (SELECT language FROM names)
GROUP BY language
