"""Spark jobs for an encyclopedia-article and message-stream workload.

Articles are turned into hashed TF-IDF features, clustered and topic-modelled,
linked into a similarity graph for PageRank, triangle counts and connected
components; messages are tokenized for running hashtag and watch-list counts,
in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
