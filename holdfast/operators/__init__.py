"""Reusable DataFrame transformations. They are parameterized by column names and never read or write paths."""
