"""Reading the study tables, raw uploads and CSV files, and shaping them into analysis rows."""
