"""DataFrame-to-DataFrame operators of each workload."""
