"""End-to-end batch jobs for any feed or table."""
