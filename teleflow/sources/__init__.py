"""Readers: tables, landed text and CSV files, queue records, literal rows."""
