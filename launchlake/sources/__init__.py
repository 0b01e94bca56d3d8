"""Reading feeds and reading or writing stored tables."""
