"""Readers for archives, provider files and message topics."""
