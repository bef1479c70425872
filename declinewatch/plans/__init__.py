"""Jobs over the three input tables, each a function of (spark, tables folder)."""
