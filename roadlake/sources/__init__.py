"""Table loading and message transports."""
