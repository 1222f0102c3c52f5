"""Readers: raw message topics, dimension tables and serving tables."""
