"""Readers for the results file and fixture pages, and the raw table layer."""
