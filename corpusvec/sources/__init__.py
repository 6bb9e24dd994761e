"""Readers and writers: count tables, TSV deliveries, stopword files, vocabulary store, vector text."""
