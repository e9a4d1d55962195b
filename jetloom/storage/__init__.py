"""Storage utilities: shared paths, the cluster's working folder and versioned outputs."""
