"""State persisted across jobs: incrementally updated tables and model versions."""
