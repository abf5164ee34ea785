"""Skew-aware joins of raw fact rows to lookup tables of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    explode,
    lit,
    octet_length,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from weekbook.operators.skew import compute_skew_slices
from weekbook.session import get_broadcast_threshold

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)
_BYTES_PER_FIELD = 8


class UnknownKeyError(LookupError):
    """Raised when a strict lookup finds a key that is missing from the parameter table."""


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return zeroifnull(F.sum(row_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure the rows and tell whether they stay within ``spark.sql.autoBroadcastJoinThreshold``.

    A stored table whose files are too large already is not read.
    """
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        _estimate_scan_bytes(df) < threshold
        and df.agg(estimate_size_bytes(df)).first()[0] <= threshold
    )


def _estimate_scan_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of the columns in a plain scan.

    Return 0 for any other plan, since its output may be far smaller than its input.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return (
        int(str(plan.stats().sizeInBytes()))
        if source.nodeName() == "LogicalRelation"
        else 0
    )


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    broadcast: bool | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one or a few rows per key, keeping the fact columns first.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled and hot keys
    are salted: their fact rows are spread over several salt values and their lookup rows are replicated to each.

    Pass a precomputed ``fits_broadcast`` result as ``broadcast`` to skip the size check. If the facts are
    expensive to compute, pass their underlying scan as ``source`` to sample hot keys from it instead.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = list(keys)
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup_df.columns if name not in keys]
    )
    output_columns = [*facts_df.columns, *lookup_columns]

    if fits_broadcast(lookup_df) if broadcast is None else broadcast:
        lookup_df = F.broadcast(lookup_df)
    elif slices := compute_skew_slices(facts_df if source is None else source, keys):
        facts_df = slices.deal(facts_df)
        lookup_df = slices.locate(lookup_df).withColumn(
            "_lane", explode(sequence(lit(0), col("_lanes") - 1))
        )
        keys.append("_lane")
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        equal_null(key, alias) if nulls_match else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    return facts_df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).select(*output_columns)


def without_keys(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the facts whose key is not in ``lookup_df`` (a null-safe anti join). Expects one lookup row per key."""
    return lookup_join(
        facts_df, lookup_df.select(*keys), keys, "left_anti", nulls_match=True
    )


def parameter_lookup(
    df: DataFrame,
    params_df: DataFrame,
    key: str,
    defaults: Mapping[str, object] | None = None,
    strict: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add each key's parameters and an ``is_known`` flag for whether the key exists in ``params_df``.

    Unmatched keys get ``defaults`` or nulls. With ``strict``, they raise ``UnknownKeyError`` instead.
    See ``lookup_join`` for ``source``.
    """
    joined_df = lookup_join(
        df, params_df.withColumn("is_known", lit(True)), [key], source=source
    )
    is_known = col("is_known").isNotNull()
    if strict and (unmatched_row := joined_df.filter(~is_known).select(key).first()):
        raise UnknownKeyError(f"no parameters for {key} {unmatched_row[0]!r}")
    filled_columns = {
        name: when(is_known, col(name)).otherwise(value)
        for name, value in (defaults or {}).items()
    }
    return joined_df.withColumns({**filled_columns, "is_known": is_known})
