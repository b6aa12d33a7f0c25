"""Bounded training samples and the held-out fold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learnt from (false for a null id)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label value, chosen by a hash of the whole row.

    The counts of the label's values, of which there are few, decide the share
    to keep, so no task ranks the rows of a frequent value.
    """
    counts = rows.groupBy(label).count().collect()
    if not counts:
        return rows
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[0], min(1.0, per_class / r["count"]))])
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_000)) < share[F.col(label)] * 1_000_000)
