"""Column expressions shared by the operators (URL, time, HTML and reply rules)."""
