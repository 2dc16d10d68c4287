"""Domain-agnostic DataFrame transformations that tolerate key skew."""
