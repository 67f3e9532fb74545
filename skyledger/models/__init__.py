"""Warehouse models: the staging layer and the marts built on it."""
