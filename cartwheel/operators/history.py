"""Change logs and type 2 (SCD2) history.

A change log holds rows ``(operation, key, sequence, payload...)`` with
operations INSERT, UPDATE and DELETE. Its history has one version per kept
INSERT or UPDATE, valid over ``[__START_AT, __END_AT)``:

1. ``__START_AT`` is the change's sequence, ``__END_AT`` the key's next kept
   sequence of any operation, or NULL while the version is open.
2. A DELETE opens nothing; a later INSERT reopens the key after the gap. An
   UPDATE without an earlier INSERT opens a version like an insert.
3. On equal key and sequence one change survives: DELETE over UPDATE over
   INSERT, then the greatest payload in a fixed column order, NULL lowest.
4. The result depends only on the set of changes: arrival order, batching and
   replayed files do not change it, and exact repeats count once.
5. A table-wide truncate at ``t`` closes every version open at ``t``.

Tie resolution is one aggregation of a struct per ``(key, sequence)``, which
Spark combines map-side; the versions are a ``lead`` over each key's changes.
Current state and time travel need no window at all: the latest change per key
is again one struct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.operators.quality import Rule

INSERT, UPDATE, DELETE, TRUNCATE = "INSERT", "UPDATE", "DELETE", "TRUNCATE"
OPERATIONS = (INSERT, UPDATE, DELETE)
START, END = "__START_AT", "__END_AT"

# Order change log defaults.
ORDER_KEY = "order_id"
ORDER_SEQUENCE = "updated_at"
ORDER_COLUMNS = ("order_id", "customer_id", "product_id", "quantity", "unit_price",
                 "status", "created_at", "updated_at")
# Payload columns that break ties between changes of one key and sequence,
# compared in this order, greatest wins.
ORDER_TIE_BREAK = ("status", "unit_price", "quantity", "customer_id", "product_id")


def operation_rank(op_col: str = "operation"):
    """DELETE 3, UPDATE 2, INSERT 1: the precedence of tied changes."""
    op = F.col(op_col)
    return F.when(op == DELETE, 3).when(op == UPDATE, 2).when(op == INSERT, 1).otherwise(0)


def change_rules(key: str = ORDER_KEY) -> list[Rule]:
    """Drop rules of the raw change table."""
    return [
        Rule("valid_operation", lambda: F.col("operation").isin(*OPERATIONS)),
        Rule(f"valid_{key}", f"{key} IS NOT NULL"),
    ]


def valid_changes(changes: DataFrame, key: str = ORDER_KEY,
                  sequence: str = ORDER_SEQUENCE) -> DataFrame:
    """Changes with a known operation, a key and a sequence."""
    return changes.filter(F.col("operation").isin(*OPERATIONS)
                          & F.col(key).isNotNull() & F.col(sequence).isNotNull())


def rejected_sequence_count(changes: DataFrame, key: str = ORDER_KEY,
                            sequence: str = ORDER_SEQUENCE):
    """Column counting otherwise valid changes rejected for a NULL sequence."""
    return F.count_if(F.col("operation").isin(*OPERATIONS) & F.col(key).isNotNull()
                      & F.col(sequence).isNull())


def _winner_struct(sequence_first: bool, key: str, sequence: str, columns, tie_break):
    payload = [c for c in columns if c not in (key, sequence)]
    rest = [c for c in payload if c not in tie_break]
    fields = [F.col(sequence).alias("seq")] if sequence_first else []
    fields += [operation_rank().alias("rank")]
    fields += [F.col(c).alias(f"t_{c}") for c in tie_break]
    fields += [F.col(c).alias(f"r_{c}") for c in rest]
    fields += [F.col("operation").alias("op")]
    return F.max(F.struct(*fields)), payload, rest


def _unpack(df: DataFrame, key: str, sequence: str, payload, tie_break, rest,
            sequence_in_struct: bool) -> DataFrame:
    cols = [F.col(key)]
    cols.append(F.col("w.seq").alias(sequence) if sequence_in_struct else F.col(sequence))
    cols.append(F.col("w.op").alias("operation"))
    for c in payload:
        field = f"t_{c}" if c in tie_break else f"r_{c}"
        cols.append(F.col(f"w.{field}").alias(c))
    return df.select(*cols)


def resolve_changes(valid: DataFrame, key: str = ORDER_KEY, sequence: str = ORDER_SEQUENCE,
                    columns=ORDER_COLUMNS, tie_break=ORDER_TIE_BREAK) -> DataFrame:
    """One change per ``(key, sequence)`` after tie resolution; repeats collapse."""
    agg, payload, rest = _winner_struct(False, key, sequence, columns, tie_break)
    picked = valid.groupBy(key, sequence).agg(agg.alias("w"))
    out = _unpack(picked, key, sequence, payload, tie_break, rest, False)
    return out.select("operation", *columns)


def latest_state(valid: DataFrame, key: str = ORDER_KEY, sequence: str = ORDER_SEQUENCE,
                 columns=ORDER_COLUMNS, tie_break=ORDER_TIE_BREAK) -> DataFrame:
    """Each key's latest kept change (any operation), in one aggregation."""
    agg, payload, rest = _winner_struct(True, key, sequence, columns, tie_break)
    picked = valid.groupBy(key).agg(agg.alias("w"))
    out = _unpack(picked, key, sequence, payload, tie_break, rest, True)
    return out.select("operation", *columns)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a history table."""
    return history.filter(F.col(END).isNull())


def current_state(valid: DataFrame, key: str = ORDER_KEY, sequence: str = ORDER_SEQUENCE,
                  columns=ORDER_COLUMNS, tie_break=ORDER_TIE_BREAK) -> DataFrame:
    """Current row of every key whose latest kept change is not a DELETE."""
    latest = latest_state(valid, key, sequence, columns, tie_break)
    return latest.filter(F.col("operation") != DELETE).select(*columns)


def state_as_of(valid: DataFrame, instant, key: str = ORDER_KEY, sequence: str = ORDER_SEQUENCE,
                columns=ORDER_COLUMNS, tie_break=ORDER_TIE_BREAK) -> DataFrame:
    """Time travel: the row of every key as it stood at ``instant``.

    Equals the history versions with ``__START_AT <= instant < __END_AT``; the
    filter on the sequence is pushed into the scan.
    """
    at = F.lit(instant).cast("timestamp") if not hasattr(instant, "_jc") else instant
    return current_state(valid.filter(F.col(sequence) <= at), key, sequence, columns, tie_break)


def versions_as_of(history: DataFrame, instant) -> DataFrame:
    """Rows of a history table valid at ``instant``."""
    at = F.lit(instant).cast("timestamp") if not hasattr(instant, "_jc") else instant
    return history.filter((F.col(START) <= at) & (F.col(END).isNull() | (at < F.col(END))))


def timeline(resolved: DataFrame, key: str = ORDER_KEY, sequence: str = ORDER_SEQUENCE) -> DataFrame:
    """Resolved changes with the time each one holds for, deletes included."""
    following = F.lead(sequence).over(Window.partitionBy(key).orderBy(sequence))
    return resolved.withColumns({START: F.col(sequence), END: following})


def scd2(resolved: DataFrame, key: str = ORDER_KEY, sequence: str = ORDER_SEQUENCE,
         columns=ORDER_COLUMNS, truncates: DataFrame | None = None) -> DataFrame:
    """Versions of resolved changes (one per key and sequence).

    ``truncates``, when given, is a one-column DataFrame of table-wide truncate
    times; a version that would stay open past a truncate ends at it.
    """
    versions = timeline(resolved, key, sequence).filter(F.col("operation") != DELETE).select(*columns, START, END)
    if truncates is None:
        return versions
    return close_at_truncates(versions, truncates)


def close_at_truncates(versions: DataFrame, truncates: DataFrame) -> DataFrame:
    """End each version at the first truncate after its start, if earlier.

    A lookup with one row per calendar day lists the truncates that can be the
    next one for a version starting that day: those of the day itself and the
    first one after it, or, on a day without any, those of the next day that
    has some. Versions meet it in an equi-join on their start day.
    """
    times = truncates.select(F.col(truncates.columns[0]).cast("timestamp").alias("t")) \
        .filter(F.col("t").isNotNull())
    first_day = times.agg(F.to_date(F.min("t"))).first()[0]
    if first_day is None:
        return versions
    days = Window.orderBy("day")
    by_day = (times.groupBy(F.to_date("t").alias("day"))
              .agg(F.array_sort(F.collect_set("t")).alias("times"))
              .select("day", F.array_append("times", F.lead(F.col("times")[0]).over(days)).alias("__times"),
                      F.coalesce(F.date_add(F.lag("day").over(days), 1), F.col("day")).alias("since")))
    lookup = by_day.select("__times", F.explode(F.sequence("since", "day")).alias("__day"))
    start_day = F.greatest(F.to_date(START), F.lit(first_day))
    following = F.array_min(F.filter("__times", lambda t: t > F.col(START)))
    return (versions.withColumn("__day", start_day).join(lookup, "__day", "left")
            .withColumn(END, F.least(F.col(END), following)).select(*versions.columns))
