"""Building blocks for distributed jobs: shared scratch space, lookup joins, ordering and graph algorithms."""
