"""DataFrame -> DataFrame operators of the popularity and sentiment workload."""
