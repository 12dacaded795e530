"""DataFrame operators: ordering, splitting, joining, featurising and scoring."""
