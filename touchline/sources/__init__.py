"""Readers of stored tables and raw provider files, feed parsing, and storage of stage tables."""
