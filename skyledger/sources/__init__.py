"""Readers for landing zone data: tables, CSV downloads and JSON feed responses."""
