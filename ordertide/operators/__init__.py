"""DataFrame operators of the order-change domain (no I/O)."""
