"""Transform ball-by-ball cricket documents into a star schema, reports and live tables with Apache Spark."""

__version__ = "0.1.0"
