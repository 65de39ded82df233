"""Column expressions shared by the jobs: cleaning, keys, privacy and exact statistics."""
