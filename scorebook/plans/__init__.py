"""Pipeline steps that build and maintain the warehouse, from landing files to the CSV export."""
