"""DataFrame -> DataFrame operators over trips, zones and shapes."""
