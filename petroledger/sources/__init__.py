"""Readers for stored tables and invoice files."""
