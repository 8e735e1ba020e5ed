"""Readers and writers: stored tables, raw stream messages, delimited log files and sinks."""
