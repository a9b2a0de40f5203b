"""Reusable, table-agnostic DataFrame transformations parameterized by column name."""
