"""Readers and writers: raw tables in, curated tables and JSON out."""
