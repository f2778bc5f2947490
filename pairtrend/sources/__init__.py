"""Readers of the stored trade tables, landed CSV trade lines and feed messages."""
