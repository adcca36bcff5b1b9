"""Readers and writers: input tables, file formats, CSV drop files and stored tables."""
