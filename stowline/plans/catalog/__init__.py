"""Catalog of books and their film adaptations, populated from fetched search pages."""
