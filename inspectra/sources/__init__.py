"""Readers and writers: landed tables, the paged service, archived scans, JSON archive, JDBC."""
