"""Skew-resistant DataFrame operators for any star schema."""
