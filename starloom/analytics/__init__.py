"""Read-only audits, reports and models over the input data and the warehouse."""
