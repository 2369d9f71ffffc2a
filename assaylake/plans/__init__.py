"""Batch jobs that build and maintain the Silver, quarantine and Gold tables."""
