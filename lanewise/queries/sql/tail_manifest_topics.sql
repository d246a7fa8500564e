SELECT * EXCLUDE (logged_at) FROM messages WHERE topic IN (SELECT topic FROM cameras)
