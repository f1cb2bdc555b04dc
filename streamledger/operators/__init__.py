"""DataFrame-to-DataFrame operators: decode, route, reduce and merge, progress, batching, reports."""
