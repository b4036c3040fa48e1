"""Sources and sinks: stored tables, topic messages, delimited text, JSON export."""
