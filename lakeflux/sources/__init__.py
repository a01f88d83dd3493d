"""File discovery and readers for landing directories."""
