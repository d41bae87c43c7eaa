"""Inputs for downstream sync steps, built without running the upstream steps."""

from functools import cached_property

from pyspark.sql import DataFrame

from orderloom.operators import order_lines, outbox, work_order_lines
from orderloom.operators.documents import lines_of, with_document_id
from orderloom.operators.headers import join_stored_headers
from orderloom.operators.items import build_item_catalog, resolve_items
from orderloom.resources import JOB, ORDER, RECIPE
from orderloom.settings import DEFAULTS
from orderloom.sources.inputs import InputTables
from orderloom.sources.scratch import materialize


class StagedPayloads(InputTables):
    """The current payloads, resolved against the stored items and headers."""

    @property
    def catalog(self) -> DataFrame:
        """The stored items, keyed by normalized code."""
        return build_item_catalog(self.items)

    @cached_property
    def orders(self) -> DataFrame:
        """The current orders that have a stored header."""
        return materialize(
            join_stored_headers(materialize(self.current(ORDER)), self.headers)
        )

    @property
    def order_lines(self) -> DataFrame:
        """The stored lines of ``orders``."""
        return lines_of(self.lines, self.orders)

    @cached_property
    def incoming_lines(self) -> DataFrame:
        """The payload lines of ``orders``."""
        return materialize(
            order_lines.incoming_lines(self.orders, self.catalog, DEFAULTS)
        )

    @property
    def job_candidates(self) -> DataFrame:
        """The subset of ``order_lines`` for manufactured items."""
        return outbox.job_candidates(self.lines, self.orders, self.items, DEFAULTS)

    @cached_property
    def recipes(self) -> DataFrame:
        """The current recipes."""
        return materialize(self.current(RECIPE))

    @cached_property
    def jobs(self) -> DataFrame:
        """The current jobs that have a stored header and a recipe."""
        stored_jobs = with_document_id(self.current(JOB), self.headers)
        return materialize(
            work_order_lines.buildable_jobs(stored_jobs, self.recipes, self.catalog)
        )

    @property
    def job_lines(self) -> DataFrame:
        """The stored lines of ``jobs``."""
        return lines_of(self.lines, self.jobs)

    @property
    def components(self) -> DataFrame:
        """The components required by ``jobs``."""
        lines = resolve_items(work_order_lines.recipe_lines(self.recipes), self.catalog)
        return work_order_lines.compute_work_order_components(self.jobs, lines)

    @property
    def new_job_lines(self) -> DataFrame:
        """The work order lines to insert for ``jobs``."""
        args = (self.job_lines, self.jobs, self.components, DEFAULTS)
        return work_order_lines.build_new_work_order_lines(*args).drop("id")
