"""voltaic: building energy and environment telemetry analytics on Spark.

The package turns raw meter exports, per-property logs and entity
notifications into typed readings, daily building tables, cleaned feature
tables, trained model chains and scored outputs with fallbacks, all as
DataFrame jobs keyed by ``building_id``.
"""

__version__ = "0.2.0"
