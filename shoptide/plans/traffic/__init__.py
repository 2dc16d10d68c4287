"""Site-wide page view and distinct visitor metrics."""
