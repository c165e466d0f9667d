"""Data quality reports on input tables, traffic and features. Review these before relying on a model."""
