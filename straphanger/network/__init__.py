"""Graph analytics on the transit network: connectivity, reachability, centrality and journeys."""
