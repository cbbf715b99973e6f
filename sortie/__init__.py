"""sortie: Spark-native audit, cleaning and triage of vehicle flight telemetry.

Composable DataFrame operators check timing and fault-label health, drop
repeated and post-gap frames, decode fault codes, derive shock magnitude,
downsample to one-second timelines that keep impact peaks, and produce the
KPIs, fault profiles and row-count lineage used in incident review, from one
flight up to a whole fleet.
"""

__version__ = "0.1.0"
