"""Spark-native football tracking and event analytics.

The library turns raw tracking lines and event feeds into a master table of
frames with aligned events, labels frames for detector training, builds
ball-motion and player-proximity features, trains MLlib detectors and
evaluates timed detections on held-out matches.  Every step is a
``DataFrame -> DataFrame`` function; sequence work is partitioned by
``(match_id, period)`` so that it scales with the number of matches, and
periods too large for one task are processed in segments.

Subpackages: ``sources`` (tables, raw files, feeds, storage), ``functions``
(column expressions), ``operators`` (the engine), ``plans`` (named queries)
and ``streaming`` (Structured Streaming jobs).
"""

__all__ = ["constants", "session", "sources", "functions", "operators", "plans", "streaming"]
