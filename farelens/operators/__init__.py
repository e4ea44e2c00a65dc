"""DataFrame -> DataFrame operators: ingest, enrichment, reports and audits."""
