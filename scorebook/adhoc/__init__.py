"""Short ad hoc queries on the input tables, intended as starting points for custom queries."""
