"""Text cleansing expressions: society lists, story fields, prices and emails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- society lists

def clean_json_list(c) -> Column:
    """Textual null stripping of a stored society list.

    Deletes every ``,null`` and then turns ``[null]`` into ``[]``. The rule is
    purely textual on purpose: the cleaned text is the identity of a society
    combination, so ``[null,5]`` and ``[5, null]`` stay as they are.
    """
    stripped = F.replace(_col(c), F.lit(",null"), F.lit(""))
    return F.replace(stripped, F.lit("[null]"), F.lit("[]"))


# --------------------------------------------------------------------- stories

UNKNOWN_AUTHOR = "Unknown Author"
# Legacy category code and what it stands for.
LEGACY_CATEGORY_CODE = "0"
LEGACY_CATEGORY = "drama"


def empty_as_null(c) -> Column:
    return F.nullif(_col(c), F.lit(""))


def clean_author(c) -> Column:
    """Author without leading or trailing spaces (tabs kept); blank or NULL is 'Unknown Author'."""
    trimmed = F.trim(_col(c))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(UNKNOWN_AUTHOR))


def clean_category(c) -> Column:
    """Category with the legacy code '0' read as 'drama'; everything else unchanged."""
    c = _col(c)
    return F.when(c == LEGACY_CATEGORY_CODE, F.lit(LEGACY_CATEGORY)).otherwise(c)


# ---------------------------------------------------------------------- prices

# A 'free' that refers to one of these is not a free ticket.
FREE_VETO_WORDS = ["drink", "wine", "beer", "free online booking"]
# Text that reads as a zero amount, and the amount it becomes.
FREE_WORD = "free"
DONATION_WORD = "donation"
ZERO_AMOUNT = "£0"
# Money type of the warehouse.
MONEY_TYPE = "decimal(9,2)"
MONEY_MAX = "9999999.99"


def normalise_price_text(c) -> Column:
    """Rewrites 'free' and 'donation' (any case) as '£0'.

    'free' is kept when the text mentions drinks or online booking; 'donation'
    is always rewritten. The pound sign keeps the zero from joining a preceding
    number ('£3.free' becomes '£3.£0').
    """
    c = _col(c)
    veto = "(?i)(" + "|".join(FREE_VETO_WORDS) + ")"
    freed = F.when(c.rlike(veto), c).otherwise(F.regexp_replace(c, "(?i)" + FREE_WORD, ZERO_AMOUNT))
    return F.regexp_replace(freed, "(?i)" + DONATION_WORD, ZERO_AMOUNT)


def price_amounts(clean_text) -> Column:
    """Money amounts in normalised price text, in text order.

    Each maximal run of digits and dots that starts with a digit and holds at
    most one dot is read as a number rounded half-up to pence; amounts that do
    not fit the money type are ignored.
    """
    runs = F.regexp_extract_all(_col(clean_text), F.lit("[0-9.]+"), 0)
    numeric = F.filter(runs, lambda r: r.rlike(r"^[0-9]+\.?[0-9]*$"))
    amounts = F.transform(numeric, lambda r: r.try_cast("decimal(38,2)"))
    fitting = F.filter(amounts, lambda a: a.isNotNull() & (F.abs(a) <= F.lit(MONEY_MAX).cast("decimal(38,2)")))
    return F.transform(fitting, lambda a: a.cast(MONEY_TYPE))


def price_bounds(raw_text) -> tuple[Column, Column]:
    """(lowest, highest) amount of raw price text; NULL when there is none."""
    amounts = price_amounts(normalise_price_text(raw_text))
    return F.array_min(amounts), F.array_max(amounts)


# ---------------------------------------------------------------------- emails

# Email classes: (suffix, label), checked in order ignoring case; anything else is 'other'.
EMAIL_CLASSES = [("cam.ac.uk", "cam.ac.uk"), ("@cantab.net", "cantab.net")]
OTHER_EMAIL_CLASS = "other"


def email_domain_class(c) -> Column:
    """Coarse class of an email address; the address itself never leaves this expression."""
    lowered = F.lower(_col(c))
    expr = None
    for suffix, label in EMAIL_CLASSES:
        cond = lowered.endswith(suffix)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(OTHER_EMAIL_CLASS)), F.lit(OTHER_EMAIL_CLASS))
