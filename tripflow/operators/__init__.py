"""DataFrame-to-DataFrame building blocks and reports over trip tables."""
