"""DataFrame operators: features, splits, metrics, learners, images, scoring."""
