"""Domain-agnostic DataFrame operators that stay exact under heavy key skew."""
