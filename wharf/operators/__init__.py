"""Relational building blocks: policies, closure, flattening, top-k, layout."""
