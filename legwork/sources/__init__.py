"""Readers for source files and input tables, and writers for output tables."""
