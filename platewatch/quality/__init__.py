"""Data quality checks. They report their findings as rows and never fail a job."""
