"""Helpers for comparing warehouse snapshots, ignoring the values of newly generated ids."""

from collections import Counter

from orderloom import TableStore
from orderloom.schemas import TABLE_SCHEMAS, WAREHOUSE_TABLES
from tests.support.payload_model import fold
from tests.support.rows import read_rows, collect_rows


def read_published_tables(spark, data_dir, out_dir):
    """Return the published items, headers and lines, using the input for any unpublished table."""
    store = TableStore(spark, str(out_dir))
    return [
        (
            collect_rows(store.read(table))
            if store.folders(table)
            else read_rows(data_dir, table)
        )
        for table in WAREHOUSE_TABLES
    ]


def _count_by_natural_key(data_dir, tables):
    """Count rows after replacing each newly generated id with its natural key."""
    key_maps = []
    natural_keys = ("code", "doc_number", "line_number")
    for table, rows, natural_key in zip(WAREHOUSE_TABLES, tables, natural_keys):
        ids, existing_ids = [row["id"] for row in rows], {
            row["id"] for row in read_rows(data_dir, table)
        }
        assert len(set(ids)) == len(ids), f"{table} repeats an id"
        assert min(set(ids) - existing_ids, default=2**63) > max(
            existing_ids, default=0
        )
        key_maps.append(
            {
                row["id"]: fold(row[natural_key])
                for row in rows
                if row["id"] not in existing_ids
            }
        )
    row_counts = Counter()
    for table, rows, key_map in zip(WAREHOUSE_TABLES, tables, key_maps):
        replacements = {
            "id": key_map,
            "item_id": key_maps[0],
            "document_id": key_maps[1],
        }
        for row in rows:
            columns = TABLE_SCHEMAS[table]
            values = (
                replacements.get(name, {}).get(row[name], row[name]) for name in columns
            )
            row_counts[(table, *values)] += 1
    return row_counts


def assert_published(spark, data_dir, out_dir, expected_tables):
    actual_counts = _count_by_natural_key(
        data_dir, read_published_tables(spark, data_dir, out_dir)
    )
    expected_counts = _count_by_natural_key(data_dir, expected_tables)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"extra {extra[:3]}\nmissing {missing[:3]}"
