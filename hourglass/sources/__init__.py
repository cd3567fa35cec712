"""Readers and writers: raw tables, delivered files, published tables, JDBC."""
