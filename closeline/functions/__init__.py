"""Column helpers shared by the operators: rounding, safe division, UTC dates."""
