"""Star schema definition, its two storage backends, and the load and repair jobs."""
