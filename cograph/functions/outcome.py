"""Column expressions for the match outcome text.

The outcome arrives as text (``True``, ``false``, `` TRUE ``, ``yes``, ...).
Only ``true`` and ``false`` (case ignored, surrounding spaces trimmed) are
read; every other text, empty text or null becomes null.  A plain cast would
accept ``yes``/``1`` or fail under ANSI mode, so it is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_outcome(text: Column | str) -> Column:
    """BOOLEAN from outcome text: 'true'/'false' in any case, else null."""
    col = F.col(text) if isinstance(text, str) else text
    norm = F.lower(F.trim(col))
    return (F.when(norm == F.lit("true"), F.lit(True))
            .when(norm == F.lit("false"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def win_loss(flag: Column | str) -> Column:
    """'WIN' / 'LOSS' text for a boolean, null stays null."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.when(col, F.lit("WIN")).when(~col, F.lit("LOSS"))
