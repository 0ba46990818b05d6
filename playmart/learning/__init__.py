"""Models trained on the activity log and the catalogue."""
