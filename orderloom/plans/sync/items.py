"""Item master sync job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.sync import steps
from orderloom.plans.sync.results import get_synced_table
from orderloom.plans.sync.run import SyncRun
from orderloom.schemas import ITEMS
from orderloom.settings import DEFAULTS, Settings
from orderloom.sources.erp import LiveErp


def sync_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    keys: Sequence[str] | None = None,
    erp: LiveErp | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert ERP stock items into the item master: all landed items, or the codes in ``keys``.

    Returns the full updated item table. ``stored_id`` is null for inserted items.
    """
    run = SyncRun.open(
        spark, data_dir, out_dir, "items", settings, keys, tables=[ITEMS], erp=erp
    )
    steps.sync_items(run, run.requests(keys))
    run.publish()
    return get_synced_table(run, run.items)
