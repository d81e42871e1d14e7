"""Flight reports: delays, punctuality, airports, the route network and data quality."""
