"""Whole jobs built from the operators: ingest, report, feed and full run."""
