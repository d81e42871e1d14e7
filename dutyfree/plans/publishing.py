"""Publish visits from the shop's request log to the visit topic."""

from pyspark.sql import DataFrame

from dutyfree.functions.visit_json import encode_visit_json
from dutyfree.functions.visit_uri import parse_visit_uri
from dutyfree.sources.topic import Topic


def publish_visits(requests: DataFrame, topic: Topic) -> None:
    """Publish one JSON visit message per page request. Each task writes its own rows to the topic."""
    topic.publish(parse_visit_uri(requests).select(encode_visit_json().alias("value")))
