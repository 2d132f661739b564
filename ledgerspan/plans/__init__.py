"""Plans: whole jobs built from the operators (request runs, landing loads)."""
