"""Readers and writers: raw record lines, text files, regions, count tables."""
