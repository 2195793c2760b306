"""Validated, immutable configuration objects: layouts, mapping rules, lookup tables and job options."""
