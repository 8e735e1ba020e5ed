"""Batch operators: the three rules, the locked-card registry and the reports built on them."""
