"""Response, audience and traffic models, all fitted on aggregates computed in Spark."""
