"""Generic table operators: current row per key, upsert, SCD2, data-quality checks."""
