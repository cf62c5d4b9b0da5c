"""Readers for the sales feeds and their validation settings."""
