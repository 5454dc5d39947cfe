"""Data quality reports for each pipeline stage. None of them modifies the data it checks."""
