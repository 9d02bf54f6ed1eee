"""Readers and writers: the feed tables and their CSV form."""
