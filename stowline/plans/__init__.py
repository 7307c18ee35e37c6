"""Batch jobs, with one package per application."""
