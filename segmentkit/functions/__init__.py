"""Column-level expressions: missing-value tests, labels, percentages and distribution tails."""
