"""Data sources and sinks: stored tables, files, relational databases and topics."""
