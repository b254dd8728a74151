"""Readers and writers: CSV bodies held in a table column, and CSV report sinks."""
