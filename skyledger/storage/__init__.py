"""Storage layer: tables, monthly history, the data lake layout and shared scratch space."""
