"""Batch entry points. Each job reads input paths, writes output paths and returns its output.

An input path contains either JSON Lines (plain or compressed) or a Parquet table.
"""
