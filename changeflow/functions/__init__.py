"""Column expressions: change keys, UTC calendars, key templates."""
