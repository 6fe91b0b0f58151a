"""Column expressions shared by the jobs: parsing, normalisation, labels, hashing."""
