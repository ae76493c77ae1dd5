"""viewrank: windowed page leaderboards on Spark.

Ranks pages by total view time within hopping event-time windows, per audience
segment (a user attribute such as gender), from page views joined to a user
changelog. The same stages run as batch DataFrame jobs and as Structured
Streaming queries, and the package also decodes and encodes the keyed, framed
Avro records and JSON collector lines that feed it.
"""

__all__ = []
