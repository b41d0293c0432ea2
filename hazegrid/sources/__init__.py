"""Readers that load stored tables and raw source files into typed DataFrames."""
