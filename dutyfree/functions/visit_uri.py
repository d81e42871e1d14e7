"""Extraction of visit fields from shop request URIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dutyfree.schemas import VISIT


def parse_visit_uri(requests: DataFrame) -> DataFrame:
    """Parse page requests into visits.

    Listing URIs are /<category>/list/<type>/ and cart URIs are /products/<sub_cat>/<type>/cart.jsp?pid=<pid>.
    Empty segments are dropped and missing ones are null. Only a URI with exactly four segments
    has a pid: the digits after the first `pid=` in the last segment, if they fit in a 32-bit integer.
    """
    segments = F.col("_segments")
    pid = F.regexp_extract(F.get(segments, 3), "pid=([0-9]*)", 1).try_cast("int")
    return (
        requests.withColumn("_segments", F.array_remove(F.split("uri", "/"), ""))
        .withColumns(
            {
                "category": F.get(segments, 0),
                "sub_cat": F.get(segments, 1),
                "type": F.get(segments, 2),
                "pid": F.when(F.size(segments) == 4, pid),
            }
        )
        .select(*VISIT)
    )
