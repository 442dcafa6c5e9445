"""End-to-end jobs: load runs, profile runs, reports, quarantine and lineage loads."""
