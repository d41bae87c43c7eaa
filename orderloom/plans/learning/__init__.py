"""Models trained on the warehouse tables and evaluated on held-out data."""
