"""Models learned from the logs: forecasts, fault scores, retirement scores and sensor groups."""
