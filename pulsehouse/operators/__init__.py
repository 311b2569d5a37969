"""Reusable, domain-agnostic relational and interval operators."""
