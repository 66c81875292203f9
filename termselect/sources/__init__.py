"""Readers and writers for review files, word lists, statistics, results and stored tables."""
