"""Column helpers: local time, JSON values, numbers and text."""
