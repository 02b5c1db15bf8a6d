"""Feature blocks and tables per order, product, seller and review."""
