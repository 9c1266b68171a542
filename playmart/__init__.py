"""playmart: a Spark-native ELT engine for a paged video-game catalogue.

It lands paged REST responses, flattens and cleans records, upserts them into
keyed landing tables, and builds a star-schema warehouse (staging models,
dimensions, a fact table, many-to-many bridges, a wide report and analyses)
with the DataFrame API.  Everything is lazy until a table is written.
"""

__all__ = ["session", "schemas"]
