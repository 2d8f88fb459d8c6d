"""Multi-step plans that build and write several derived tables in one run."""
