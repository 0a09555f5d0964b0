SELECT * FROM wide_fact WHERE status <> 'refunded'
