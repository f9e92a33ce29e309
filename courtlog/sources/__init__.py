"""Readers of the landed tables and the typed "current" views built on them."""
