"""Structured Streaming: running revenue per country over arriving CSV files."""
