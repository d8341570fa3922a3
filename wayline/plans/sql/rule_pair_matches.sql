WITH p AS (
  SELECT r.rule_id, a.color, a.seq AS first_seq,
         (SELECT min(b.seq) FROM shape_items b WHERE b.color = a.color AND b.shape = r.second AND b.seq > a.seq) AS second_seq
  FROM shape_items a JOIN shape_rules r ON a.shape = r.first)
SELECT * FROM p WHERE second_seq IS NOT NULL
