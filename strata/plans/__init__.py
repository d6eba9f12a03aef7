"""The warehouse model: silver and gold tables, reports, merges and loads."""
