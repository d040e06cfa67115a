"""Spark SQL expression builders for type conversions, exact ratios, accounting periods and masking."""
