"""Boosted-tree purchase models: training, validation, tuning, persistence and scoring."""
