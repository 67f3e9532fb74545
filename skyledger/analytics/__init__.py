"""Analytics on worldwide positions and individual flights that the marts do not cover."""
