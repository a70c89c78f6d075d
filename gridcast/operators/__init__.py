"""DataFrame-to-DataFrame operators: features, graph, windows, matching, metrics and reports."""
