"""Table operators: cleaning, nesting, modelling, keys and analysis."""
