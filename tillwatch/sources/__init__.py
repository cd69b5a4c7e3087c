"""Readers and writers for input tables, message logs and their formats, tables and archives."""
