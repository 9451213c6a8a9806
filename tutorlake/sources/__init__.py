"""Sources: raw log tables, the dimension log, feeds and message topics."""
