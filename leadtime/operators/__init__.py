"""Domain-agnostic DataFrame operators that take column names as arguments."""
