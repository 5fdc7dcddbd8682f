"""DataFrame -> DataFrame operators: staging, enrichment, marts, monitor, reports, quality."""
