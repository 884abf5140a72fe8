"""DataFrame operators of the identity graph: ingest, graph updates, sink, reports."""
