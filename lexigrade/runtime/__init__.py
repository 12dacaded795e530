"""Sessions, shared storage and partitioning: what every job needs from the cluster."""
