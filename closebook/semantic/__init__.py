"""Advisory semantic checks that static data quality rules cannot express."""
