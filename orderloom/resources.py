"""ERP resource definitions: endpoints, logging options and payload schemas."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column

from orderloom.functions.fields import (
    DateField,
    Field,
    BooleanField,
    IntegerField,
    DecimalField,
    TextField,
    TimestampField,
)
from orderloom.functions.text import is_distinct_from, fold


@dataclass(frozen=True, eq=False)
class Resource:
    """An ERP endpoint and its payload schema.

    Attributes:
        name: The resource's name in outputs.
        table: The input table that holds its landed responses.
        path: The URL path that the encoded request key is appended to.
        log_label: The label of its payload log entries.
        always_logged: Whether to log successful calls as well as failures.
        http_method: The HTTP method used to call the endpoint.
        key_width: The maximum request key length the warehouse can store, if there is a limit.
        root: The response body field that holds the payload. None for the report, whose body
            has a single, arbitrarily named field that holds the lines.
        fields: The root object's fields.
        array: The root object's field that holds the lines.
        line_fields: The fields of each line.
        rules: Extra validation rules by name. Each predicate is true for an invalid typed payload.
    """

    name: str
    table: str
    path: str
    log_label: str
    always_logged: bool = False
    http_method: str = "GET"
    key_width: int | None = None
    root: str | None = None
    fields: dict[str, Field] = field(default_factory=dict)
    array: str | None = None
    line_fields: dict[str, Field] = field(default_factory=dict)
    rules: dict[str, Callable[[Column], Column]] = field(default_factory=dict)


REPORT = Resource(
    name="report",
    table="report_responses",
    path="/Report/Open%20Orders",
    log_label="report",
    always_logged=True,
    array="rows",
    line_fields={"reference": TextField(50)},
)

ORDER = Resource(
    name="order",
    table="order_responses",
    path="/Sales%20Order/",
    log_label="order ",
    always_logged=True,
    key_width=15,
    root="order",
    fields={
        "customer_account_code": TextField(30, must_fit=True),
        "customer_name": TextField(100, must_fit=True),
        "customer_branch_code": TextField(10),
        "document_date": DateField(),
        "status": TextField(50),
        "warehouse_code": TextField(4, must_fit=True),
        "due_date": DateField(),
    },
    array="order_lines",
    line_fields={
        "line_no": IntegerField(),
        "warehouse": TextField(4, must_fit=True),
        "measure": TextField(5, must_fit=True),
        "stock_code": TextField(25, must_fit=True),
        "description": TextField(60, must_fit=True),
        "ordered": DecimalField(18, 5),
    },
)

ITEM = Resource(
    name="item",
    table="item_responses",
    path="/Stock%20Item/",
    log_label="item_failed",
    root="stockitem",
    fields={
        "stock_code": TextField(50),
        "stock_description": TextField(150),
        "measure": TextField(20),
        "active": TextField(10),
        "stock_category": TextField(20),
        "product_group": TextField(30),
        "id": TextField(50),
    },
)

JOB_PUT = Resource(
    name="job_put",
    table="job_acks",
    path="/Job/",
    log_label="job_response",
    always_logged=True,
    http_method="PUT",
)

JOB = Resource(
    name="job",
    table="job_responses",
    path="/Job/",
    log_label="job_failed",
    root="job",
    fields={
        "job_no": TextField(30, must_fit=True),
        "job_description": TextField(100, must_fit=True),
        "date_created": TimestampField(),
        "date_last_modified": TimestampField(),
        "active": BooleanField(),
        "warehouse_code": TextField(10),
        "stock_code": TextField(25, must_fit=True),
        "quantity": DecimalField(19, 5),
        "delivery_details": TextField(50),
    },
    rules={"wrong_job": lambda job: is_distinct_from(fold(job["job_no"]), "call_key")},
)

RECIPE = Resource(
    name="recipe",
    table="recipe_responses",
    path="/Stock%20Recipe/",
    log_label="recipe_failed",
    root="stock_recipe",
    fields={"recipe_yield": DecimalField(19, 3)},
    array="recipe_lines",
    line_fields={
        "stock_code": TextField(25, must_fit=True),
        "quantity_required": DecimalField(19, 3),
    },
    rules={"zero_yield": lambda recipe: recipe["recipe_yield"] == 0},
)

RESOURCES = (REPORT, ORDER, ITEM, JOB_PUT, JOB, RECIPE)
KEYED_RESOURCES = (ORDER, ITEM, JOB_PUT, JOB, RECIPE)
PARSED_RESOURCES = (REPORT, ORDER, ITEM, JOB, RECIPE)
