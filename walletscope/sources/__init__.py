"""Sources and sinks: fixed schemas, reads, curation, deliveries, staging and writes."""
