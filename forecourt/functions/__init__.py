"""Row-level column expressions that each extract a single value."""
