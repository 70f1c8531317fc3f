"""Readers and writers for tables, export files and topics."""
