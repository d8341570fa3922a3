SELECT id, post_type_id, creation_date, score, title, tags FROM posts
