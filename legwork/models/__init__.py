"""MLlib models for flight delays and cancellations."""
