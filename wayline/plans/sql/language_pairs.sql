WITH p AS (
  SELECT DISTINCT id, tags FROM posts
  WHERE tags IS NOT NULL
    AND creation_date BETWEEN TIMESTAMPTZ '2010-01-01 00:00:00+00' AND TIMESTAMPTZ '2021-01-01 00:00:00+00'),
t AS (SELECT DISTINCT id, lower(unnest(regexp_extract_all(tags, '<([^>]*)>', 1))) AS language FROM p),
u AS (SELECT * FROM t WHERE language IN (SELECT trim(lower(name), ' ') FROM languages)),
n AS (SELECT language, count(*) AS n FROM u GROUP BY language),
b AS (SELECT x.language AS language_a, y.language AS language_b, count(*) AS both
      FROM u x JOIN u y ON x.id = y.id AND x.language < y.language GROUP BY ALL)
SELECT language_a, language_b, b.both, b.both / (x.n + y.n - b.both) AS overlap
FROM b JOIN n x ON x.language = language_a JOIN n y ON y.language = language_b
