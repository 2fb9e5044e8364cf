"""Preparing language-model training text: filtering, deduplicating, mixing and encoding documents."""
