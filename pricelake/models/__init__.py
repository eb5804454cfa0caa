"""Statistical price models, fitted on the cluster."""
