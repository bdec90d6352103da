"""Columns derived from arrays of text spans ``(kind, start, end, ...)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` by start, then by the place of the kind in ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_summary(spans: Column, base_kinds: list[str], more_kinds: list[str]) -> list[Column]:
    """Count per base kind, a digest of the base spans and the list of all."""
    base = F.filter(spans, lambda s: s["kind"].isin(*base_kinds))
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [*map(count, base_kinds), F.sha2(_listed(base, base_kinds), 256).alias("base_sha256"),
            _listed(spans, base_kinds + more_kinds).alias("spans")]
