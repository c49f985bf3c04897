"""DataFrame-to-DataFrame operators of the link-analysis engine."""
