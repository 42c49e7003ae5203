"""Data quality checks, and quarantines that keep invalid records out of Gold."""
