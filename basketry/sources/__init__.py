"""Readers, writers and shared storage for intermediate results."""
