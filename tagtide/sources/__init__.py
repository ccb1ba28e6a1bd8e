"""Readers for the input tables and the CSV export landing folder."""
