SELECT * FROM paired_entries
