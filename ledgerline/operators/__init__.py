"""DataFrame -> DataFrame operators over the bronze, silver and gold layers."""
