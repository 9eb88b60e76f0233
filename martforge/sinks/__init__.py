"""Table sinks: a versioned-folder table convention with merge, upsert,
replace and append writes, the load-audit log, and CSV export."""
