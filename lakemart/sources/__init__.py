"""Readers and writers for incoming CSV files, lake layers and shared scratch storage."""
