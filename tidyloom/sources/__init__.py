"""Readers and writers for file directories, CSV, JSON, Excel workbooks, databases and persisted results."""
