"""End-to-end pipelines: cleaning, the priced sales fact and report building blocks."""
