"""Frame-to-frame operators: NULL-safe deletes, grouping, SQL NOT IN membership, audits and sketches."""
