"""Jobs over the versioned cell store and its change and scan logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.operators import cells, edit_audit, state_store
from salesflow.plans.orders import record_totals
from salesflow.session import new_run_dir, saved
from salesflow.sources import regions
from salesflow.sources import store as files
from salesflow.sources.tables import read_table

# Version stamped on cells written from freshly computed totals.
TOTALS_VERSION = 1800000000000


def store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wide_cells")


def edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_edits")


def scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scan_requests")


def cells_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return cells.current_cells(store(spark, root))


def cells_retain_versions(spark: SparkSession, root: str, n: int = cells.MAX_VERSIONS) -> DataFrame:
    return cells.retain_versions(store(spark, root), n)


def cells_version_pressure(spark: SparkSession, root: str) -> DataFrame:
    return cells.version_pressure(store(spark, root))


def cells_get_row(spark: SparkSession, root: str) -> DataFrame:
    return cells.scan(store(spark, root), scans(spark, root), ["get"])


def cells_prefix_scan(spark: SparkSession, root: str) -> DataFrame:
    return cells.scan(store(spark, root), scans(spark, root), ["prefix"])


def cells_prefix_columns(spark: SparkSession, root: str) -> DataFrame:
    return cells.scan(store(spark, root), scans(spark, root), ["columns"])


def cells_range_scan(spark: SparkSession, root: str) -> DataFrame:
    return cells.scan(store(spark, root), scans(spark, root), ["range"])


def cells_bulk_scan(spark: SparkSession, root: str) -> DataFrame:
    return cells.scan(store(spark, root), scans(spark, root),
                      ["get", "prefix", "columns", "range"])


def cells_upsert(spark: SparkSession, root: str) -> DataFrame:
    return cells.upsert(store(spark, root), edits(spark, root))


def cells_upsert_map(spark: SparkSession, root: str) -> DataFrame:
    return cells.upsert_map(store(spark, root), edits(spark, root))


def cells_delete(spark: SparkSession, root: str) -> DataFrame:
    return cells.delete(store(spark, root), edits(spark, root))


def cells_apply_edits(spark: SparkSession, root: str) -> DataFrame:
    """The new store, written beside the old one, after the whole edit log."""
    return saved(cells.apply_edits(store(spark, root), edits(spark, root)), "store")


def store_regions(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """Write the store in key order, in ``n`` regions a table, and list the regions."""
    path = new_run_dir(spark, "store-regions")
    regions.write_regions(store(spark, root), path, n)
    return regions.read_bounds(spark, path)


def edit_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each edit wrote, replaced or removed, and which edits had no effect."""
    return edit_audit.edit_log_audit(store(spark, root), edits(spark, root))


def totals_to_cells(spark: SparkSession, root: str, version: int = TOTALS_VERSION) -> DataFrame:
    return cells.totals_to_state_cells(record_totals(spark, root), version)


def totals_to_area_order_cells(spark: SparkSession, root: str,
                               version: int = TOTALS_VERSION) -> DataFrame:
    return cells.totals_to_area_order_cells(record_totals(spark, root), version)


def legacy_state_decode(spark: SparkSession, root: str) -> DataFrame:
    return cells.decode_state_cells(cells_current_snapshot(spark, root))


def state_store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals that are missing, left over or wrong against all landed orders."""
    return state_store.reconcile(legacy_state_decode(spark, root), record_totals(spark, root))


def state_table_reset(spark: SparkSession, root: str) -> DataFrame:
    """The store after its state table was dropped and created again empty."""
    path = new_run_dir(spark, "store")
    files.reset_table(spark, path, "state")
    return files.with_replaced(store(spark, root), path)


def state_table_backfill(spark: SparkSession, root: str,
                         version: int = TOTALS_VERSION) -> DataFrame:
    """The store after its state table was dropped and filled from all landed orders."""
    path = new_run_dir(spark, "store")
    files.replace_table(totals_to_cells(spark, root, version), path, "state")
    return files.with_replaced(store(spark, root), path)


def totals_to_state_cells_merge(spark: SparkSession, root: str,
                                version: int = TOTALS_VERSION) -> DataFrame:
    """The new store, written beside the old one, with fresh totals as newest state cells."""
    return saved(cells.merge_cells(store(spark, root), totals_to_cells(spark, root, version)), "store")
