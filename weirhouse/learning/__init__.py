"""Lightweight models trained on the tables and persisted for scoring."""
