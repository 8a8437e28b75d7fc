"""Shop (e-commerce) warehouse: staging, the order fact, customer and product dimensions, and marts."""
