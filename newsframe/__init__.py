"""newsframe: news aggregation analytics as Spark DataFrame jobs.

Feed fetches become a deduplicated article store, article text is cleaned and
classified by topic, and named entities are found and linked to encyclopedia
pages. Every step is a DataFrame-to-DataFrame operator; ``newsframe.plans``
composes them into jobs over a folder of tables and ``newsframe.streaming``
runs the same jobs incrementally with Structured Streaming.
"""

__version__ = "0.1.0"
