"""End-to-end jobs that read inputs, run calculations and checks, and write or maintain outputs."""
