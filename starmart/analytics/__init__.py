"""Analytics on the warehouse tables: exact trends, sketch-based estimates and models."""
