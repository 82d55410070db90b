"""Reports on delay, punctuality and cancellations."""
