"""Output tables that remain consistent if a job fails mid-write."""
