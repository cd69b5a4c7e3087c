"""Column expressions: time, money, identifiers, risk rules and histograms."""
