"""Reports beyond the two Gold tables: sales, risk, approximate aggregates and fraud networks."""
