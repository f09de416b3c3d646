"""Readers for input tables and CSV files, and storage for results."""
