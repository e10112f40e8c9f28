"""DataFrame-to-DataFrame operators: corpus hygiene, mentions, graph building,
ranking, label propagation, communities and export."""
