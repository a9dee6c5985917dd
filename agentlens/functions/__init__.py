"""Reusable column expressions and ranking helpers."""
