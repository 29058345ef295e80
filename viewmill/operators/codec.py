"""Decode broker messages into views and encode views as messages, for both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.payload import serialize_view, parse_view, decode_payload


def decode_messages(
    messages: DataFrame,
    keep: Sequence[str] = (),
    zone: str = "UTC",
    skip: Sequence[str] = (),
) -> DataFrame:
    """Decode each message into the ``keep`` columns plus the view's fields. Malformed messages yield null fields.

    ``inline`` stops the optimizer from duplicating the JSON parse in every downstream filter. It also prevents
    schema pruning, so callers list the fields they don't need in ``skip``.
    """
    view = parse_view(decode_payload(F.col("msg_value")), zone, skip)
    return messages.select(*keep, F.inline(F.array(view)))


def encode_views(views: DataFrame) -> DataFrame:
    """Encode each view record as a keyless message with UTF-8 JSON in msg_value."""
    return views.select(serialize_view().cast("binary").alias("msg_value"))
