"""Test data builders and result comparison."""
