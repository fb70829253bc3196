"""DataFrame-to-DataFrame operators: hits, contigs, cassettes, proteins, clusters."""
