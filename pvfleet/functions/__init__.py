"""Column expressions shared by the operators (time bounds, rules, JSON)."""
