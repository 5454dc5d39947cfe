"""Schemas and constraints for the input tables and every warehouse layer."""
