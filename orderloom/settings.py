"""Business settings for a sync."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class Settings:
    """Site-specific settings that can be changed without modifying job code.

    Attributes:
        run_time: The run's logical timestamp, used for audit columns, for aging overdue
            orders and to identify the run. Jobs never read the wall clock, so reruns are
            deterministic; the CLI passes the current time.
        audit_user: The user that the sync writes to the ``audit_user`` column.
        manufactured_categories: Item categories whose order lines need a manufacturing job.
        warehouse_aliases: Pairs mapping an ERP line warehouse to its picking warehouse.
        job_category: The category of every job sent to the ERP.
        invoice_method: The invoice method of every job sent to the ERP.
    """

    run_time: datetime = datetime(2025, 3, 1)
    audit_user: str = "INTEGRATION"
    manufactured_categories: tuple[str, ...] = ("MATT", "BASE")
    warehouse_aliases: tuple[tuple[str, str], ...] = (("CPTM", "CPTB"),)
    job_category: str = "MAN"
    invoice_method: str = "Manufacture"


DEFAULTS = Settings()
