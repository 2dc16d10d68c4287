"""User journey analysis: purchases, abandoned carts and custom event patterns."""
