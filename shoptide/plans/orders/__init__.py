"""Order payment timeout detection."""
