"""Dashboard measures, defined once and evaluated with arbitrary groupings and filters."""
