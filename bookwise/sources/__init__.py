"""Readers and writers: source tables, snapshots, delimited text, workbooks, JDBC."""
