"""The payment table and the hourly merchant rollup: loading, merging and reconciling."""
