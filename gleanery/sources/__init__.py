"""Readers for input files and archives, and writers for results."""
