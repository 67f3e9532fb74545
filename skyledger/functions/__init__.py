"""Scalar helper functions built from native ``Column`` expressions, with no Python UDFs."""
