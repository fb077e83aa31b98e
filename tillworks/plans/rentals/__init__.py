"""Film rental analytics by customer, title and category."""
