"""The sales star schema: table definitions, full rebuilds, reporting views and audits."""
