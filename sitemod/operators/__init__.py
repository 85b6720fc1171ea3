"""DataFrame -> DataFrame steps of the feature and scoring jobs."""
