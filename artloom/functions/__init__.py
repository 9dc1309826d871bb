"""Native column expressions shared by all domains."""
