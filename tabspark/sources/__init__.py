"""Readers for input tables and raw CSV files, and writers for job output."""
