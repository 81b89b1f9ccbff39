"""DataFrame-in, DataFrame-out operators keyed by ``building_id``."""
