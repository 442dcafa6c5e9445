"""Readers: the loader's input tables, decoded landing lines, dialect scans, audit logs."""
