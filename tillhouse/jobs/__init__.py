"""Jobs with side effects: loading, exporting, repairing and publishing."""
