"""Relational and numeric building blocks, each a DataFrame → DataFrame function."""
