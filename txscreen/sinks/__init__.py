"""Wire formats and writers: JSON messages, alert log lines, tables."""
