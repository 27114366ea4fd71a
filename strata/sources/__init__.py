"""Readers: landed tables, JSON files, JDBC tables and HTTP requests."""
