"""Versioned wide-column cell store kept as a long-form DataFrame.

A store row is one version of one cell: ``tbl, row_key, family, qualifier,
version, value``.  Reads see the newest version of each cell; writes add
versions (an equal version replaces the value); deletes remove every version
of a column or of a whole row; history is trimmed to the newest ``n``
versions per cell.  Writes and deletes are bulk transforms from a DataFrame of
changes to a new store DataFrame, so a whole change log is one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.schemas import CELL_COLUMNS, CELL_KEY

# Column families each table is created with: the state table and the
# area_order table have the single family cf; person_info has base_info and
# extra.
TABLE_FAMILIES = {
    "state": ["cf"],
    "area_order": ["cf"],
    "person_info": ["base_info", "extra"],
}

# Versions kept per cell.
MAX_VERSIONS = 10

VERSION_KEY = CELL_KEY + ["version"]


def current_cells(store: DataFrame) -> DataFrame:
    """The newest version of every cell (map-side combined, skew-safe)."""
    newest = F.max(F.struct("version", "value"))
    return (store.groupBy(*CELL_KEY).agg(newest.alias("n"))
            .select(*CELL_KEY, F.col("n.version").alias("version"),
                    F.col("n.value").alias("value")))


def retain_versions(store: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Keep the ``n`` highest versions of each cell.

    The ``row_number() <= n`` filter becomes a partial window-group limit, so
    a cell with a very long history sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*CELL_KEY).orderBy(F.col("version").desc())
    return (store.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= n).select(*CELL_COLUMNS))


def version_pressure(store: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Per table and family: cells, versions, cells over ``n`` and excess versions."""
    per_cell = store.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("k"))
    return (per_cell.groupBy("tbl", "family")
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.sum("k").cast("bigint").alias("n_versions"),
                 F.sum((F.col("k") > n).cast("long")).alias("n_over"),
                 F.sum(F.greatest(F.col("k") - n, F.lit(0))).cast("bigint").alias("n_dropped")))


# ---------------------------------------------------------------- scans

SCAN_OUTPUT = ["scan_id"] + CELL_COLUMNS


# Row keys a range covers, with c characters common to both bounds (-1 without an
# upper bound): keys that rise above the lower bound after i characters, keys from the
# lower bound on, keys that part from both bounds at once, and keys that fall below the
# upper bound after i characters.
RANGE_SPANS = """concat(
  transform(filter(sequence(0, length(lo)), i -> i > c and i < length(lo)), i -> struct(
    left(lo, i) as prefix, substring(lo, i + 1, 1) as above, string(null) as below)),
  filter(array(struct(lo as prefix, string(null) as above, string(null) as below)),
         x -> c < length(lo)),
  filter(array(struct(left(lo, c) as prefix, substring(lo, c + 1, 1) as above,
                      substring(hi, c + 1, 1) as below)),
         x -> c between 0 and length(lo) - 1),
  transform(filter(sequence(0, coalesce(length(hi), 0)),
                   i -> i < length(hi) and i >= if(c < length(lo), c + 1, c)), i -> struct(
    left(hi, i) as prefix, string(null) as above, substring(hi, i + 1, 1) as below)))"""


def _range_spans(ranges: DataFrame) -> DataFrame:
    """Ranges as prefixes, some with bounds for the character that follows.

    The next character must be greater than ``above`` and less than ``below``; null
    means no bound, and a key that ends has the empty text there.
    """
    return (ranges.selectExpr("request", "tbl", "start_key AS lo", "nullif(stop_key, '') AS hi")
            .where("hi IS NULL OR lo < hi")
            .selectExpr("*", "if(hi IS NULL, -1, size(filter(sequence(0, length(lo)), "
                        "i -> i > 0 AND startswith(hi, left(lo, i))))) AS c")
            .selectExpr("request", "tbl", f"inline({RANGE_SPANS})"))


def _prefixes_of_keys(keys: DataFrame, wanted: DataFrame) -> DataFrame:
    """``keys`` once per beginning of ``row_key`` that is as long as a ``wanted`` prefix.

    The lengths are few: no more than the longest requested key has characters.
    """
    lengths = wanted.groupBy("tbl").agg(F.collect_set(F.length("prefix")).alias("lengths"))
    return (keys.join(lengths, "tbl")
            .select("tbl", "row_key", F.explode("lengths").alias("n")).where("n <= length(row_key)")
            .withColumn("prefix", F.expr("left(row_key, n)")))


def _wanted_prefixes(keys: DataFrame, scans: DataFrame, kinds: list[str]) -> DataFrame:
    """Requests as row-key prefixes; ``whole`` ones match only a key of that length.

    ``request`` is what an answer needs: the scan's id and, if only some columns are
    asked for, these in ``named``.
    """
    requests = scans.where(F.col("kind").isin(kinds) & F.col("start_key").isNotNull()).selectExpr(
        "struct(scan_id, if(kind = 'columns' AND coalesce(size(qualifiers), 0) > 0, "
        "struct(family, qualifiers), null) AS named) AS request", "tbl", "kind", "start_key", "stop_key")
    plain = requests.where("kind != 'range'").selectExpr(
        "request", "tbl", "start_key AS prefix", "kind = 'get' AS whole")
    if "range" not in kinds:
        return plain
    spans = _range_spans(requests.where("kind = 'range'"))
    bounded = spans.where("above IS NOT NULL OR below IS NOT NULL")
    # The characters that do follow a bound's prefix in the store, at most an alphabet each.
    following = (_prefixes_of_keys(keys, bounded)
                 .join(bounded.select("tbl", "prefix").distinct(), ["tbl", "prefix"], "left_semi")
                 .selectExpr("tbl", "prefix", "substring(row_key, n + 1, 1) AS next").distinct())
    longer = (bounded.join(following, ["tbl", "prefix"])
              .where("(above IS NULL OR next > above) AND (below IS NULL OR next < below)")
              .selectExpr("request", "tbl", "prefix || next AS prefix", "next = '' AS whole"))
    return plain.union(spans.where("above IS NULL AND below IS NULL").selectExpr(
        "request", "tbl", "prefix", "false AS whole")).union(longer)


def scan(store: DataFrame, scans: DataFrame, kinds: list[str]) -> DataFrame:
    """Current cells that each request of the given ``kinds`` asks for.

    ``get`` reads the row ``start_key``; ``prefix`` and ``columns`` read rows that begin
    with it, ``columns`` only the named ones if any are; ``range`` reads rows from
    ``start_key`` up to ``stop_key``, not included (empty: no bound). A null
    ``start_key`` finds nothing. Every request becomes a few exact prefixes, which
    equi-joins match with the row keys alone. The newest versions are taken once for all
    requests and join last, so no shuffle carries a cell once per request.
    """
    keys = store.select("tbl", "row_key").distinct()
    wanted = _wanted_prefixes(keys, scans, kinds)
    asked = wanted.where("whole").select("request", "tbl", F.col("prefix").alias("row_key"))
    if kinds != ["get"]:
        prefixes = wanted.where("NOT whole").drop("whole")
        asked = asked.union(_prefixes_of_keys(keys, prefixes).join(prefixes, ["tbl", "prefix"])
                            .select("request", "tbl", "row_key"))
    named = F.expr("request.named IS NULL OR (family = request.named.family AND "
                   "array_contains(request.named.qualifiers, qualifier))")
    # A merge join deals the answers out by row; a broadcast would leave all of a common prefix in one task.
    return (asked.join(current_cells(store).hint("merge"), ["tbl", "row_key"]).where(named)
            .select("request.scan_id", *CELL_COLUMNS))


# ---------------------------------------------------------------- writes

def _families_frame(store: DataFrame) -> DataFrame:
    spark = store.sparkSession
    rows = [(t, f) for t, fams in TABLE_FAMILIES.items() for f in fams]
    return spark.createDataFrame(rows, "tbl string, family string")


def valid_family(edits: DataFrame, store: DataFrame) -> DataFrame:
    """Edits whose family exists in their table; others are rejected."""
    return edits.join(F.broadcast(_families_frame(store)), ["tbl", "family"], "left_semi")


def put_writes(edits: DataFrame, store: DataFrame, ops=("put", "put_map")) -> DataFrame:
    """Versions written by put edits: one per (edit, column) with ``edit_id``.

    ``put`` writes its first column; ``put_map`` writes every column of the
    parallel ``qualifiers``/``vals`` lists.  A position without a column name or
    value writes nothing.
    """
    puts = valid_family(edits.where(F.col("op").isin(*ops)), store)
    single = (puts.where(F.col("op") == "put")
              .select("edit_id", F.lit(0).alias("i"), "tbl", "row_key", "family",
                      F.get("qualifiers", 0).alias("qualifier"), "version",
                      F.get("vals", 0).alias("value")))
    multi = (puts.where(F.col("op") == "put_map")
             .select("edit_id", "tbl", "row_key", "family", "version",
                     F.posexplode("qualifiers").alias("i", "qualifier"), "vals")
             .select("edit_id", "i", "tbl", "row_key", "family", "qualifier", "version",
                     F.get("vals", F.col("i")).alias("value")))
    return (single.unionByName(multi)
            .where("qualifier is not null and version is not null and value is not null"))


def _latest_per_version(writes: DataFrame) -> DataFrame:
    latest = F.max(F.struct("edit_id", "i", "value"))
    return (writes.groupBy(*VERSION_KEY).agg(latest.alias("w"))
            .select(*VERSION_KEY, F.col("w.value").alias("value")))


def apply_puts(store: DataFrame, writes: DataFrame) -> DataFrame:
    """Add written versions; an equal version replaces the stored value.

    Stored versions that a write replaces are removed with an anti-join on the
    (cell, version) key; the small side of it is the write set, which the
    optimizer broadcasts when it is small enough.
    """
    latest = _latest_per_version(writes)
    kept = store.join(latest.select(*VERSION_KEY), VERSION_KEY, "left_anti")
    return kept.unionByName(latest.select(*CELL_COLUMNS))


def upsert(store: DataFrame, edits: DataFrame) -> DataFrame:
    return apply_puts(store, put_writes(edits, store, ("put",)))


def upsert_map(store: DataFrame, edits: DataFrame) -> DataFrame:
    return apply_puts(store, put_writes(edits, store, ("put_map",)))


def deletes(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deleted rows (``edit_id, tbl, row_key``) and deleted columns of rows."""
    dels = edits.where(F.col("op") == "delete")
    whole = F.coalesce(F.size("qualifiers"), F.lit(0)) == 0
    rows = dels.where(whole).select("edit_id", "tbl", "row_key")
    cols = (dels.where(~whole)
            .select("edit_id", "tbl", "row_key", "family",
                    F.explode("qualifiers").alias("qualifier")))
    return rows, cols


def delete(store: DataFrame, edits: DataFrame) -> DataFrame:
    """Remove all versions of named columns, or of whole rows in every family."""
    rows, cols = deletes(edits)
    kept = store.join(rows.select("tbl", "row_key").distinct(), ["tbl", "row_key"], "left_anti")
    return kept.join(cols.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti")


def apply_edits(store: DataFrame, edits: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Replay an edit log in ``edit_id`` order, then keep ``n`` versions per cell.

    Order matters only between a delete and the versions that existed before
    it, so each version carries the id of the edit that wrote it (stored
    versions count as written before every edit) and survives unless a later
    delete covers its column or row.  Among surviving writes of one version
    the latest edit wins.  All steps are joins and aggregations.
    """
    stored = store.select(F.lit(-1).cast("bigint").alias("edit_id"), F.lit(0).alias("i"),
                          *CELL_COLUMNS)
    versions = stored.unionByName(put_writes(edits, store))
    rows, cols = deletes(edits)
    row_del = rows.groupBy("tbl", "row_key").agg(F.max("edit_id").alias("row_del"))
    col_del = cols.groupBy(*CELL_KEY).agg(F.max("edit_id").alias("col_del"))
    alive = (versions.join(row_del, ["tbl", "row_key"], "left")
             .join(col_del, CELL_KEY, "left")
             .where(F.col("edit_id") > F.greatest(F.coalesce("row_del", F.lit(-2)),
                                                  F.coalesce("col_del", F.lit(-2)))))
    latest = _latest_per_version(alive.select("edit_id", "i", *CELL_COLUMNS))
    return retain_versions(latest, n)


# ---------------------------------------------------------------- layouts

def totals_to_state_cells(totals: DataFrame, version: int) -> DataFrame:
    """Day/province totals as ``state`` cells: ``cf:amt_P`` and ``cf:num_P`` per day."""
    amt = totals.select(F.col("create_date").alias("row_key"),
                        F.concat(F.lit("amt_"), "province_id").alias("qualifier"),
                        F.col("sum_amt").cast("string").alias("value"))
    num = totals.select(F.col("create_date").alias("row_key"),
                        F.concat(F.lit("num_"), "province_id").alias("qualifier"),
                        F.col("order_num").cast("string").alias("value"))
    return (amt.unionByName(num)
            .select(F.lit("state").alias("tbl"), "row_key", F.lit("cf").alias("family"),
                    "qualifier", F.lit(version).cast("bigint").alias("version"), "value"))


def totals_to_area_order_cells(totals: DataFrame, version: int) -> DataFrame:
    """Sales totals as ``area_order`` cells: row ``day_P``, column ``cf:order_amt``."""
    return totals.select(
        F.lit("area_order").alias("tbl"),
        F.concat_ws("_", "create_date", "province_id").alias("row_key"),
        F.lit("cf").alias("family"), F.lit("order_amt").alias("qualifier"),
        F.lit(version).cast("bigint").alias("version"),
        F.col("sum_amt").cast("string").alias("value"))


def state_numbers(value: str) -> tuple[Column, Column]:
    """``txid`` and ``val`` of a state cell's text ``{"txid": .., "val": ..}``.

    Both are null unless the text is an object whose ``txid`` is a whole number and
    whose ``val`` is a number; quoted numbers are not.
    """
    # The parser stops after the first value, so in a list whatever follows shows.
    cell = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    txid, val = (F.schema_of_variant(F.try_variant_get(cell, f"$[0].{c}", "variant")) for c in ("txid", "val"))
    typed = ((txid == "BIGINT") & val.rlike("^(BIGINT|DOUBLE|DECIMAL)")
             & F.try_variant_get(cell, "$[1]", "variant").isNull())
    return (F.when(typed, F.try_variant_get(cell, "$[0].txid", "bigint")),
            F.when(typed, F.try_variant_get(cell, "$[0].val", "decimal(28,2)")))


def decode_state_cells(current: DataFrame) -> DataFrame:
    """Typed rows from state cells, one per day, metric and province."""
    state = current.where((F.col("tbl") == "state") & (F.col("family") == "cf")
                          & F.col("qualifier").rlike("^(amt|num)_.+"))
    txid, val = state_numbers("value")
    return state.select(
        F.col("row_key").alias("create_date"),
        F.substring("qualifier", 1, 3).alias("metric"),
        F.substring("qualifier", 5, 1 << 30).alias("province_id"),
        "version", txid.alias("txid"), val.alias("val"))


def merge_cells(store: DataFrame, rows: DataFrame, n: int = MAX_VERSIONS) -> DataFrame:
    """Write ``rows`` into the store as puts, then keep ``n`` versions per cell."""
    writes = rows.select(F.lit(0).cast("bigint").alias("edit_id"), F.lit(0).alias("i"),
                         *CELL_COLUMNS)
    return retain_versions(apply_puts(store, writes), n)
