"""Report parameters and the two rule presets of the exposure report.

The report exists in two flavours that disagree on five points.  Both are kept
as presets of one set of operators so a user can pick either, or mix them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

DEFAULT_REPORT_DATE = "2025-02-25"
DEFAULT_STATUS = "OPEN"
DEFAULT_MONTHS_BACK = 1
DEFAULT_TARGET_CURRENCY = "EUR"
# Classes that get their own sum and mean columns, in report order.
CLASS_VALUES = ("CLASS_A", "CLASS_B", "CLASS_C", "CLASS_D")

# Largest dimension (in rows) that is shipped to every executor for a
# broadcast join; above it the join shuffles both sides on the join keys.
DEFAULT_BROADCAST_ROWS = 2_000_000


@dataclass(frozen=True)
class ReportRules:
    """How the report treats the five points where its two front ends differ.

    average: "mean" is the arithmetic mean of a group's allocations per class;
        "per_transaction" sums, over transactions, the mean of the group's
        allocations inside each transaction.
    partition_cutoff: drop a surviving transaction row loaded after D.
    share_scale: None keeps the share as written; an int rounds it half away
        from zero to that many places before multiplying.
    fold_case: lower-case txn_type before comparing it with the classes.
    json_mode: "strict" accepts only the fixed list shape; "lenient" reads any
        JSON array of objects.
    """

    average: str = "mean"
    partition_cutoff: bool = False
    share_scale: int | None = None
    fold_case: bool = True
    json_mode: str = "strict"

    def with_(self, **changes) -> "ReportRules":
        return replace(self, **changes)


DATAFRAME_RULES = ReportRules()
SQL_RULES = ReportRules(
    average="per_transaction",
    partition_cutoff=True,
    share_scale=2,
    fold_case=False,
    json_mode="lenient",
)
