"""Jobs that build the bronze, silver and gold layers."""
