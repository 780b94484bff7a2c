"""I/O for input tables, warehouse tables, published artifacts and scratch space."""
