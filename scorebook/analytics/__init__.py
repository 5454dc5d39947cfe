"""Scorecards, statistics and dashboard tables computed from the flattened match, player and delivery tables."""
