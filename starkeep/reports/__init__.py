"""Churn reports built on the star schema and the staging table."""
