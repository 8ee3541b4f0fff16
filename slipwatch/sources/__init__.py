"""Readers for input tables, workbooks and text sheets, and sinks for job output."""
