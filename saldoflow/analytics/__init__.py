"""Read-only audit analytics over the ledger and the intake history."""
