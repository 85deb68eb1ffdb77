"""Readers and writers: declared table schemas, corpora, keyed files, the article store."""
