"""Models fitted to the stored data: fraud probability, rule weights, outliers and volumes."""
