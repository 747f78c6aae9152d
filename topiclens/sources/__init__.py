"""Readers and writers: review tables, uploaded text files, edit feeds, reports."""
