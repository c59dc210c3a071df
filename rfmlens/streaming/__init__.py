"""Structured Streaming jobs over arriving invoice-line files.

Every job keeps its progress in a checkpoint folder, so it can be stopped and started
again at any point without losing or repeating a file, and it publishes versioned
outputs (``batch_id=<n>`` partitions) that readers pick the latest of.
"""
