"""Reading stored tables, landing payloads, and writing tables back."""
