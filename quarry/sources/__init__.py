"""Readers and writers: shop tables, text, JSON, columnar formats, folders and JDBC."""
