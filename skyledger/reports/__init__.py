"""Dashboard report tables, built from marts or their exported extracts."""
