"""Live-stream chat analytics on Spark: ingestion, text cleaning, message scoring,
six chat signals with alerts and history, and classifier training and evaluation."""
