"""Readers and writers: file corpora, document tables and the saved text layouts."""
