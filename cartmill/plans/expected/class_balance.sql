SELECT category AS revenue, sessions, share FROM {{category_frequencies}} WHERE column_name = 'revenue'
