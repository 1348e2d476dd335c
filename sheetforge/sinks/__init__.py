"""Writers for stage tables, audits and history snapshots."""
