"""Test data and simple, unoptimized reference implementations for verifying the jobs."""
