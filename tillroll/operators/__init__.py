"""Lazy ``DataFrame -> DataFrame`` analytics over raw or clean invoice lines."""
