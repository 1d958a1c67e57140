"""The insurance warehouse: table jobs, reports, history analytics, checks and models."""
