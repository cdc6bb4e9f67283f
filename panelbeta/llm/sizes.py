"""Choice of join by measured size, and removal of documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbeta.session import cut_lineage

# Tables up to this size are sent to every task; larger ones are joined by a shuffle.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` with a broadcast hint if its rows, at ``row_bytes`` each, fit the limit.

    Counting runs the plan, so pass a checkpointed table. The join result is the same.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def without_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows with no id stay."""
    ids = cut_lineage(dropped.select("doc_id").distinct())
    return docs.join(broadcast_if_small(ids, 32), "doc_id", "left_anti").select(docs.columns)
