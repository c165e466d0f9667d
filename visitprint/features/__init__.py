"""Feature engineering: transform raw requests into one feature row per user."""
