"""Data quality checks that detect source issues and reconcile rows from raw to Gold."""
