"""Item rankings by view count and their changes over time."""
