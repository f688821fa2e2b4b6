"""Readers and writers: raw study tables, workbooks and CSV exports."""
