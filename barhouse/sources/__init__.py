"""Readers for stored tables and uploaded files."""
