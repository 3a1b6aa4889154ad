"""Silver, gold and report tables composed from the operators."""
