"""Readers and writers for raw inputs, CSV files, published tables and scratch storage."""
