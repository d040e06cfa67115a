"""Insurance finance pipelines with audit controls, from landed extracts to the ledger and reports."""
