"""Column-level helpers and small driver-side math (distributions, linear algebra)."""
