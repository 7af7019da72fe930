"""Readers for topics, landed envelope files and stored log tables."""
