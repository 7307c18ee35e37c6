"""Retail warehouse: CSV batches to stage, Data Vault, star schema and reports."""
