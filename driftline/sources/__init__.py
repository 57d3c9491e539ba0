"""Readers for the typed input tables and for raw line sources."""
