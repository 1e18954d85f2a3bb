"""Data quality checks for the constraints that a relational database would enforce."""
