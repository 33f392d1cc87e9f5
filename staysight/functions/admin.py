"""Administrative id recodes and flags (admission type, discharge disposition, admission source)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paper-style coarse groups: {label: ids}; anything else takes the default label.
PAPER_ADMISSION_TYPE = {"Emergency/Urgent/Trauma": [1, 2, 7], "Elective": [3], "Unknown/Not available": [5, 6, 8]}
PAPER_ADMISSION_TYPE_DEFAULT = "Other/Newborn"
PAPER_DISCHARGE = {"Home": [1]}
PAPER_DISCHARGE_DEFAULT = "Other"
PAPER_SOURCE = {"Emergency room": [7], "Physician/clinic referral": [1, 2, 3]}
PAPER_SOURCE_DEFAULT = "Other"

# Detailed groups.
DETAILED_ADMISSION_TYPE = {
    "Emergency/Urgent": [1, 2],
    "Elective": [3],
    "Newborn": [4],
    "Trauma Center": [7],
    "Unknown/Not mapped": [5, 6, 8],
}
DETAILED_DISCHARGE = {
    "Home": [1],
    "Home health": [6],
    "Left AMA": [7],
    "Expired": [11, 19, 20, 21],
    "Hospice": [13, 14],
    "Transfer/Facility": [2, 3, 4, 5, 22, 23, 24, 27, 28, 29, 30],
    "Unknown/Not mapped": [18, 25, 26],
}
DETAILED_SOURCE = {
    "Referral": [1, 2, 3],
    "Emergency Room": [7],
    "Transfer": [4, 5, 6, 10, 18, 22, 25, 26],
    "Birth-related": [11, 12, 13, 14, 23, 24],
    "Unknown/Not mapped": [9, 15, 17, 20, 21],
    "Court/Law enforcement": [8],
}
DETAILED_DEFAULT = "Other"

# Membership flags: (flag, column, ids).
ADMIN_FLAGS = [
    ("emergency_or_urgent_admission", "admission_type_id", [1, 2, 7]),
    ("elective_admission", "admission_type_id", [3]),
    ("discharged_home", "discharge_disposition_id", [1]),
    ("discharged_home_health", "discharge_disposition_id", [6]),
    ("left_ama", "discharge_disposition_id", [7]),
    ("discharged_transfer_facility", "discharge_disposition_id", DETAILED_DISCHARGE["Transfer/Facility"]),
    ("emergency_room_source", "admission_source_id", [7]),
    ("transfer_source", "admission_source_id", DETAILED_SOURCE["Transfer"]),
]


def recode(ids: Column, groups: dict[str, list[int]], default: str) -> Column:
    """Map an id column through ``{label: ids}``; unknown or null ids take ``default``."""
    expr = None
    for label, members in groups.items():
        cond = ids.isin(members)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def flag(ids: Column, members: list[int]) -> Column:
    """1 when the id is one of ``members``, else 0 (never null)."""
    return F.coalesce(ids.isin(members), F.lit(False)).cast("int")


def raw_label(prefix: str, ids: Column) -> Column:
    """``<prefix>_<id>`` text for the raw-id mode."""
    return F.concat(F.lit(f"{prefix}_"), ids.cast("string"))
