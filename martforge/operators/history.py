"""Change history: type-2 dimensions, timestamped snapshots, insert-if-absent and cascading deletes.

Two families of versioned tables are kept separate because their rules differ:

* dated SCD2 (``scd2_*``): inclusive ``date_debut``/``date_fin`` and a version number; a key
  missing from a load is left open; a change closes the old version the day before.
* timestamped snapshots (``snapshot_*``): half-open ``[valid_from, valid_to)`` bounds; a key
  missing from a load is closed at that load; a returning key opens a new version.

Each family has an incremental form (apply one load to the current state, returning the next
state, which the caller writes to a *new* path) and a set-based replay of many loads at once
(one shuffle by business key, then windows per key).  Both give the same rows; the replay
is what a backfill uses, the incremental form what a daily run uses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.functions.dates import date_lit, exact_time, ts_lit
from martforge.functions.hashing import md5_parts
from martforge.operators.ordering import global_order


class DuplicateKeyError(ValueError):
    """A load holds the same business key more than once."""


def _any(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def differs_from_previous(cols: Sequence[str], w: Window) -> Column:
    """True when any column differs, NULL-safely, from the previous row of the window."""
    return _any([~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols])


def assert_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise DuplicateKeyError if any key value occurs twice."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what}: key {tuple(dup[0])[:-1]} occurs {dup[0]['count']} times")


# --------------------------------------------------------------------------- dated SCD2

SCD2_COLUMNS = ["date_debut", "date_fin", "est_courant", "version", "date_chargement"]


def scd2_change_types(load: DataFrame, current: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """Label each load row 'new', 'changed' or 'unchanged' against the current versions.

    Only ``tracked`` columns count, compared NULL-safely and exactly.
    """
    cur = current.select(key, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.lit(True).alias("_known"))
    j = load.join(cur, key, "left")
    change = _any([~F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in tracked])
    label = (F.when(F.col("_known").isNull(), F.lit("new"))
              .when(change, F.lit("changed")).otherwise(F.lit("unchanged")))
    return j.select(*load.columns, label.alias("change_type"))


def scd2_advance(current: DataFrame, load: DataFrame, as_of: dt.date, key: str, tracked: Sequence[str],
                 attrs: Sequence[str], surrogate: str, check_unique: bool = True) -> tuple[DataFrame, DataFrame]:
    """Apply one load to the current versions of a dated SCD2 dimension: (versions that it closes, current ones after it).

    New keys get version 1; a changed key has its current version closed on ``as_of`` - 1
    day and a new version opened on ``as_of`` with the next version number and a fresh
    surrogate key (continuing after the largest one in use, which a current version always has).
    Unchanged keys, changes of untracked columns and keys absent from the load are left alone.
    """
    if check_unique:
        assert_unique(load, [key], "load")
    labelled = scd2_change_types(load, current, key, tracked)
    moving = labelled.where(F.col("change_type") != "unchanged")
    changed_keys = moving.where(F.col("change_type") == "changed").select(key)

    closing = current.join(changed_keys, key, "left_semi") \
        .withColumn("date_fin", F.date_sub(date_lit(as_of), 1)).withColumn("est_courant", F.lit(False))
    prev_version = current.select(key, F.col("version").alias("_prev_version"))
    top = current.agg(F.max(surrogate)).collect()[0][0] or 0
    added = (moving.join(prev_version, key, "left")
             .select(key, *attrs,
                     date_lit(as_of).alias("date_debut"), F.lit(None).cast("date").alias("date_fin"),
                     F.lit(True).alias("est_courant"),
                     (F.coalesce(F.col("_prev_version"), F.lit(0)) + 1).cast("int").alias("version"),
                     ts_lit(as_of).alias("date_chargement")))
    ranked, _ = global_order(added, [(key, True)], position="_p")
    added = ranked.withColumn(surrogate, (F.col("_p") + F.lit(top)).cast("long")).drop("_p")
    cols = current.columns
    return closing.select(cols), current.join(changed_keys, key, "left_anti").select(cols).unionByName(added.select(cols))


def scd2_merge(dim: DataFrame, load: DataFrame, as_of: dt.date, key: str, tracked: Sequence[str],
               attrs: Sequence[str], surrogate: str, check_unique: bool = True) -> DataFrame:
    """``scd2_advance`` over a whole dimension, closed versions included: its next state."""
    closed, current = scd2_advance(dim.where("est_courant"), load, as_of, key, tracked, attrs, surrogate, check_unique)
    return dim.where("NOT est_courant").unionByName(closed).unionByName(current)


def scd2_versions(loads: DataFrame, key: str, load_date: str, tracked: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Versions, without surrogate keys, that applying every load in ``load_date`` order with scd2_merge gives.

    Loads hold at most one row per (key, load_date).  A load row opens a version when it is
    the key's first row or its tracked values differ from the key's previous row: an
    unchanged row always equals the then-current version, so comparing with the previous
    row is comparing with the current version.
    """
    w = Window.partitionBy(key).orderBy(load_date)
    opens = F.lag(load_date).over(w).isNull() | differs_from_previous(tracked, w)
    marked = loads.select(key, load_date, *attrs, opens.alias("_opens"))
    versions = marked.where("_opens")
    next_start = F.lead(load_date).over(w)
    return versions.select(
        key, *attrs,
        F.col(load_date).alias("date_debut"),
        F.date_sub(next_start, 1).alias("date_fin"),
        next_start.isNull().alias("est_courant"),
        F.row_number().over(w).cast("int").alias("version"),
        F.col(load_date).cast("timestamp_ntz").alias("date_chargement"))


def scd2_replay(loads: DataFrame, key: str, load_date: str, tracked: Sequence[str],
                attrs: Sequence[str], surrogate: str, **order_options) -> DataFrame:
    """``scd2_versions`` with surrogate keys in order of (date_debut, key), as successive merges assign them."""
    versions = scd2_versions(loads, key, load_date, tracked, attrs)
    ranked, _ = global_order(versions, [("date_debut", True), (key, True)], position="_p", **order_options)
    return ranked.withColumnRenamed("_p", surrogate)


def scd2_replay_change_types(loads: DataFrame, key: str, load_date: str, tracked: Sequence[str]) -> DataFrame:
    """Each load row labelled as scd2_change_types would label it against the state before its load."""
    w = Window.partitionBy(key).orderBy(load_date)
    label = (F.when(F.lag(load_date).over(w).isNull(), F.lit("new"))
              .when(differs_from_previous(tracked, w), F.lit("changed"))
              .otherwise(F.lit("unchanged")))
    return loads.select("*", label.alias("change_type"))


# --------------------------------------------------------------------------- timestamped snapshots

VALID_FROM, VALID_TO, VERSION_ID = "dbt_valid_from", "dbt_valid_to", "dbt_scd_id"


def _version_id(key: str) -> Column:
    return md5_parts(F.col(key), exact_time(VALID_FROM, " "))


def snapshot_replay(rows: DataFrame, load_times: DataFrame, key: str, load_time: str,
                    check_cols: Sequence[str]) -> DataFrame:
    """Versions that applying every load in time order with snapshot_apply gives.

    ``rows`` holds at most one row per (key, load_time); ``load_times`` lists every load,
    including loads in which a key is missing.  A row opens a version when it is the key's
    first, when the key was missing from the load just before, or when a checked column
    changed.  A version ends at the load that follows its last row (a change or an absence),
    and stays open when that row is in the latest load.

    The load list has one row per load, so it is broadcast: its size is the number of
    loads, not the data volume.
    """
    loads = load_times.select(load_time).distinct()
    lw = Window.orderBy(load_time)
    loads = loads.select(load_time, F.lag(load_time).over(lw).alias("_prev_load"),
                         F.lead(load_time).over(lw).alias("_next_load"))
    r = rows.join(F.broadcast(loads), load_time)
    w = Window.partitionBy(key).orderBy(load_time)
    prev = F.lag(load_time).over(w)
    opens = prev.isNull() | ~prev.eqNullSafe(F.col("_prev_load")) | differs_from_previous(check_cols, w)
    r = r.withColumn("_opens", opens.cast("int"))
    r = r.withColumn("_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    run_rest = Window.partitionBy(key, "_run").orderBy(load_time) \
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    r = r.withColumn("_end", F.last("_next_load").over(run_rest))
    cols = [c for c in rows.columns]
    out = r.where(F.col("_opens") == 1).select(*cols, F.col(load_time).alias(VALID_FROM),
                                                F.col("_end").alias(VALID_TO))
    return out.select(*cols, _version_id(key).alias(VERSION_ID), VALID_FROM, VALID_TO)


def snapshot_advance(open_: DataFrame, rows: DataFrame, key: str, at: dt.datetime,
                     check_cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Apply one load taken at ``at`` to a snapshot's open versions: (versions that it closes, open ones after it).

    Open versions whose checked columns changed, and open versions whose key is missing
    from the load, close at ``at``; changed, new and returning keys open a version from
    ``at``.  Applying the same load again changes nothing.
    """
    cols = [c for c in rows.columns]
    inc = rows.select(*[F.col(c).alias(f"_in_{c}") for c in cols], F.lit(True).alias("_present"))
    j = open_.alias("o").join(inc, F.col(f"o.{key}") == F.col(f"_in_{key}"), "full_outer")
    has_open = F.col(f"o.{VALID_FROM}").isNotNull()
    present = F.col("_present").isNotNull()
    change = _any([~F.col(f"o.{c}").eqNullSafe(F.col(f"_in_{c}")) for c in check_cols])
    ends = ~present | change

    def kept(which: Column, until: Column) -> DataFrame:
        return j.where(has_open & which).select(
            *[F.col(f"o.{c}") for c in cols], F.col(f"o.{VERSION_ID}"), F.col(f"o.{VALID_FROM}"), until.alias(VALID_TO))

    still_open = F.lit(None).cast("timestamp_ntz")
    opened = j.where(present & (~has_open | change)).select(
        *[F.col(f"_in_{c}").alias(c) for c in cols], ts_lit(at).alias(VALID_FROM), still_open.alias(VALID_TO))
    opened = opened.select(*cols, _version_id(key).alias(VERSION_ID), VALID_FROM, VALID_TO)
    return kept(ends, ts_lit(at)), kept(~ends, still_open).unionByName(opened)


def snapshot_apply(state: DataFrame, rows: DataFrame, key: str, at: dt.datetime,
                   check_cols: Sequence[str]) -> DataFrame:
    """``snapshot_advance`` over a whole snapshot, closed versions included: its next state."""
    closed, current = snapshot_advance(state.where(F.col(VALID_TO).isNull()), rows, key, at, check_cols)
    return state.where(F.col(VALID_TO).isNotNull()).select(closed.columns).unionByName(closed).unionByName(current)


# --------------------------------------------------------------------------- inserts and deletes

def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, arrival: str | None = None) -> DataFrame:
    """Rows of ``target`` plus incoming rows whose key the target lacks.

    Existing rows win; several incoming rows of one key collapse to the earliest by
    ``arrival`` (remaining ties by the other columns).  Applying the same batch twice
    changes nothing.
    """
    fresh = incoming.join(target.select(key), key, "left_anti")
    order = [arrival] if arrival else []
    rest = [c for c in fresh.columns if c != key and c not in order]
    first = fresh.groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    fresh = first.select(key, *[F.col(f"_first.{c}").alias(c) for c in rest])
    return target.unionByName(fresh.select(target.columns))


class RestrictViolation(RuntimeError):
    """Rows to delete are still referenced and the policy is 'restrict'."""


def delete_with_references(chain: Sequence[tuple[str, DataFrame, str, str | None]], doomed: Column,
                           policy: str = "cascade") -> dict[str, tuple[DataFrame, DataFrame]]:
    """Delete the rows of the first table matching ``doomed`` and, with 'cascade', every row
    that references a deleted row down the chain.

    ``chain`` lists (name, table, key, foreign key to the previous table); the first entry's
    foreign key is None.  Returns name -> (remaining rows, deleted rows).  With 'restrict'
    nothing is deleted and RestrictViolation is raised if the second table references a
    doomed row.  Rows whose foreign key is NULL or points nowhere are never touched.
    """
    name0, table0, key0, _ = chain[0]
    gone = table0.where(F.coalesce(doomed, F.lit(False)))
    out = {name0: (table0.where(~F.coalesce(doomed, F.lit(False))), gone)}
    parent_keys = gone.select(F.col(key0).alias("_k")).distinct()
    if policy == "restrict" and len(chain) > 1:
        name1, table1, _, fk1 = chain[1]
        if table1.join(parent_keys, F.col(fk1) == F.col("_k"), "left_semi").limit(1).count():
            raise RestrictViolation(f"{name0} rows to delete are referenced by {name1}")
        return out | {n: (t, t.limit(0)) for n, t, _, _ in chain[1:]}
    if policy != "cascade" and policy != "restrict":
        raise ValueError(f"unknown policy {policy!r}")
    for name, table, key, fk in chain[1:]:
        hit = F.col(fk) == F.col("_k")
        removed = table.join(parent_keys, hit, "left_semi")
        kept = table.join(parent_keys, hit, "left_anti")
        out[name] = (kept, removed)
        parent_keys = removed.select(F.col(key).alias("_k")).distinct()
    return out
