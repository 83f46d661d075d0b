"""Reading the raw extracts and reading or writing CSV and versioned outputs."""
