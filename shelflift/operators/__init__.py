"""Domain-agnostic relational operators that are robust to key skew."""
