"""The types of payload fields, and how each is read from its JSON value.

The ERP quotes numbers and flags as it pleases, so a value is first taken as text and then
converted. A conversion that fails gives null, never an error.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import cut

_MANTISSA_PATTERN = r" *[-+]?[0-9.]+"
_SCIENTIFIC_PATTERN = rf"\A({_MANTISSA_PATTERN})[eE]([-+]?[0-9]+) *\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


class Field(ABC):
    """A field type. ``raw_type`` is what the JSON parser is asked to deliver."""

    raw_type = "string"

    @abstractmethod
    def read(self, raw: Column) -> Column:
        """The typed value, or null."""

    def is_given(self, raw: Column) -> Column:
        """Whether the payload holds a value at all. One that then reads as null is unreadable."""
        return raw.isNotNull()


@dataclass(frozen=True)
class TextField(Field):
    """Text cut to ``width``. With ``must_fit``, losing more than spaces is a fault."""

    width: int
    must_fit: bool = False

    def read(self, raw: Column) -> Column:
        return cut(raw, self.width)

    def is_too_long(self, raw: Column) -> Column:
        """Whether cutting the text loses anything but trailing spaces."""
        return F.length(F.rtrim(raw)) > self.width


class IntegerField(Field):
    """A 32-bit integer."""

    def read(self, raw: Column) -> Column:
        return raw.try_cast("int")


@dataclass(frozen=True)
class DecimalField(Field):
    """A decimal, with halves rounded away from zero.

    It is parsed as a variant because a bare number parsed as a string passes through a
    double and loses digits.
    """

    precision: int
    scale: int
    raw_type = "variant"

    def read(self, raw: Column) -> Column:
        text = raw.cast("string")
        plain = F.when(text.rlike(rf"\A{_MANTISSA_PATTERN} *\z"), text)
        digits = plain.otherwise(self._with_modest_exponent(text))
        return digits.try_cast(f"decimal({self.precision},{self.scale})")

    def _with_modest_exponent(self, text: Column) -> Column:
        """A number that rounds, or overflows, just as this one does.

        Rounding 1e-99999999 as it stands takes minutes. Once the point has moved past all digits
        of both the number and the type, moving it further changes nothing.
        """
        mantissa, exponent = (
            F.regexp_extract(text, _SCIENTIFIC_PATTERN, group) for group in (1, 2)
        )
        far = F.when(
            mantissa.rlike("[1-9]"), F.length(mantissa) + self.precision
        ).otherwise(0)
        modest = F.greatest(-far, F.least(far, exponent.try_cast("double"))).cast("int")
        return F.concat(mantissa, F.lit("e"), modest.cast("string"))

    def is_given(self, raw: Column) -> Column:
        return raw.isNotNull() & ~F.is_variant_null(raw)


class BooleanField(Field):
    """``true``, ``false``, ``1`` or ``0``."""

    def read(self, raw: Column) -> Column:
        return F.when(raw.isin("true", "1"), True).when(raw.isin("false", "0"), False)


class DateField(Field):
    """``yyyy-MM-dd``, ignoring any time after it. Empty text is no date."""

    def read(self, raw: Column) -> Column:
        return F.when(raw.rlike(rf"\A{_DATE_PATTERN}"), cut(raw, 10).try_cast("date"))

    def is_given(self, raw: Column) -> Column:
        return raw != ""


class TimestampField(Field):
    """``yyyy-MM-ddTHH:mm:ss`` with an optional fraction. Empty text is no time."""

    def read(self, raw: Column) -> Column:
        return F.when(
            raw.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), raw.try_cast("timestamp_ntz")
        )

    def is_given(self, raw: Column) -> Column:
        return raw != ""
