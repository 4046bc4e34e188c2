"""Models trained on the stored sales data."""
