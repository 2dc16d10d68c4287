"""Registration and sales metrics from the shop database's change data capture (CDC) feed."""
