"""Readers and writers for tables, CSV exports, job output and stored models."""
