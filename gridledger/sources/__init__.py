"""Readers and writers for input tables, report folders, workbooks, CSV datasets and stored tables."""
