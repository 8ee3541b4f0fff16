"""Test data builders and assertion helpers."""
