SELECT * FROM paired_entries WHERE status = 'closed'
