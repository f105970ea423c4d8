"""Column expressions shared by the plans: dates, outcomes and JSON records."""
