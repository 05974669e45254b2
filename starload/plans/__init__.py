"""Star schema definitions and the load steps they drive."""
