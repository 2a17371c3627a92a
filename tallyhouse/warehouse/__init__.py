"""Star schema built from raw exports: cleaning rules, table definitions and read access."""
