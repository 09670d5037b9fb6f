"""Data quality and health reports for collectors, topics and tables."""
