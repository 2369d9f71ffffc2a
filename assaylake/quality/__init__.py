"""Data quality: rule suites, validation reports, and profiling of raw data and source files."""
