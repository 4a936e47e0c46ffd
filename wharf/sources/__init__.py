"""Readers for tables, staged files and documents."""
