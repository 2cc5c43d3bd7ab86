"""DataFrame -> DataFrame operators: staging, incidents, marts, reports, search."""
