SELECT DISTINCT id, tags FROM posts
WHERE tags IS NOT NULL
  AND creation_date BETWEEN TIMESTAMPTZ '2010-01-01 00:00:00+00' AND TIMESTAMPTZ '2021-01-01 00:00:00+00'
