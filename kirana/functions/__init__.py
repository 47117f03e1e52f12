"""Column-level helpers: measures, rounding, dates and keyed random draws."""
