"""tidewater: event-stream and time-series analytics on Spark DataFrames.

Operators are plain functions from DataFrame to DataFrame (usable with
``df.transform``).  Keys, arrival order, event time and conditions are explicit
arguments, so Catalyst plans every step and results do not depend on partitioning.
"""

__version__ = "0.1.0"
