"""Approximate queries using sketches and samples instead of the full trip data."""
