"""Writers: safe overwrites, schema-evolving overwrites, catalog tables, audits and exports."""
