"""Reusable DataFrame operators: relational helpers, profiling, features, models, metrics."""
