"""Readers and writers: Parquet layers, CSV, JDBC, directory trees and synthetic data."""
