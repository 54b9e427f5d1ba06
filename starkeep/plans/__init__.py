"""Warehouse loads for staging, dimensions and facts, and the pipelines that orchestrate them."""
