"""Query plans: the star schema, its loads, and the reports built on it."""
