"""Sinks: delimited text, per-group text files, merged tables, topics, lists."""
