"""Reports over the whole sales history: products, stock and buyers."""
