"""Structured Streaming jobs: the running stock ledger and feedback-driven retraining."""
