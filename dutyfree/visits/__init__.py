"""Shop visit reports: event counts, user journeys, audiences, products and topic health."""
