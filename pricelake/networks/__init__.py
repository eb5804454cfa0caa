"""Network analysis of stations linked by addresses, matching prices and leader-follower price changes."""
