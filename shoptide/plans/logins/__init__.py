"""Login failure analysis and attack detection."""
