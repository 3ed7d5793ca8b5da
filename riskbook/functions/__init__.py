"""Column builders: numerics, ladders, text normalisation and risk formulas."""
