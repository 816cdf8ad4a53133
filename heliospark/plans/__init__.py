"""Jobs that write tables: extracts, loads, the scheduled run and maintenance."""
