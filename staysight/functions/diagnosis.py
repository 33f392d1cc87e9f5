"""Diagnosis-code rules as native Column expressions.

Codes are ICD-9-style text (``428``, ``250.83``, ``V57``, ``E885``). Every rule reads the
code with surrounding spaces trimmed and parses it as a number only when the whole text
is a plain decimal, so junk such as ``4O1``, ``428..1`` or ``nan`` never becomes a number.
Rules are data (label, closed ranges, integer parts); a compiler turns them into one
ordered ``CASE WHEN`` chain, so no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Clinical groups, first match wins: (label, closed ranges, integer parts).
GROUP_RULES = [
    ("Circulatory", [(390, 459)], [785]),
    ("Respiratory", [(460, 519)], [786]),
    ("Digestive", [(520, 579)], [787]),
    ("Diabetes", [], []),  # 250 <= x < 251, handled as a half-open range below
    ("Injury/Poisoning", [(800, 999)], []),
    ("Musculoskeletal", [(710, 739)], []),
    ("Genitourinary", [(580, 629)], [788]),
    ("Neoplasms", [(140, 239)], []),
]

# Chapters, first match wins: (label, closed ranges, integer parts).
CHAPTER_RULES = [
    ("Infectious", [(1, 139)], []),
    ("Neoplasms", [(140, 239)], []),
    ("Endocrine/Metabolic", [(240, 279)], []),
    ("Blood", [(280, 289)], []),
    ("Mental", [(290, 319)], []),
    ("Nervous/Sense", [(320, 389)], []),
    ("Circulatory", [(390, 459)], [785]),
    ("Respiratory", [(460, 519)], [786]),
    ("Digestive", [(520, 579)], [787]),
    ("Genitourinary", [(580, 629)], [788]),
    ("Pregnancy", [(630, 679)], []),
    ("Skin", [(680, 709)], []),
    ("Musculoskeletal", [(710, 739)], []),
    ("Congenital", [(740, 759)], []),
    ("Perinatal", [(760, 779)], []),
    ("Symptoms", [(780, 799)], []),
    ("Injury/Poisoning", [(800, 999)], []),
]

# Chapters that get per-stay presence and count columns.
PROFILED_CHAPTERS = [
    "Neoplasms",
    "Endocrine/Metabolic",
    "Mental",
    "Circulatory",
    "Respiratory",
    "Genitourinary",
    "Injury/Poisoning",
]

# Older two-level integer coding on half-open ranges: (code, [lo, hi) ranges, integer parts).
LEVEL1_RULES = [
    (1, [(390, 460)], [785]),
    (2, [(460, 520)], [786]),
    (3, [(520, 580)], [787]),
    (4, [(250, 251)], []),
    (5, [(800, 1000)], []),
    (6, [(710, 740)], []),
    (7, [(580, 630)], [788]),
    (8, [(140, 240)], []),
]
LEVEL2_RULES = [
    (1, [(390, 399)], []),
    (2, [(401, 415)], []),
    (3, [(415, 460)], []),
    (4, [], [785]),
    (5, [(460, 489)], []),
    (6, [(490, 497)], []),
    (7, [(500, 520)], []),
    (8, [], [786]),
    (9, [(520, 530)], []),
    (10, [(530, 544)], []),
    (11, [(550, 554)], []),
    (12, [(555, 580)], []),
    (13, [], [787]),
    (14, [], [250]),
    (15, [(800, 1000)], []),
    (16, [(710, 740)], []),
    (17, [(580, 630)], []),
    (18, [], [788]),
    (19, [(140, 240)], []),
    (20, [(240, 280)], []),
    (21, [(680, 710)], [782]),
    (22, [(290, 320)], []),
]

# Comorbidity flags (each prefixed cm_).
# Matched on the text before the dot:
STEM_FLAGS = {
    "congestive_heart_failure": ["428"],
    "arrhythmia": ["426", "427"],
    "renal_failure": ["585", "586"],
    "aids": ["042", "043", "044"],
    "rheumatoid_collagen": ["701", "710", "714", "720", "725"],
    "coagulopathy": ["286", "287"],
    "obesity": ["278"],
    "fluid_electrolyte": ["276"],
    "deficiency_anemia": ["280", "281"],
}
# Matched on the numeric value, closed ranges:
RANGE_FLAGS = {
    "valvular": [(394, 397)],
    "pulmonary_circulation": [(415, 417)],
    "peripheral_vascular": [(440, 443)],
    "hypertension": [(401, 405)],
    "paralysis": [(342, 344)],
    "neurological": [(331, 337)],
    "chronic_pulmonary": [(490, 496)],
    "diabetes_uncomplicated": [(250.0, 250.3)],
    "diabetes_complicated": [(250.4, 250.9)],
    "hypothyroid": [(243, 244)],
    "liver_disease": [(570, 573)],
    "peptic_ulcer": [(531, 534)],
    "lymphoma": [(200, 202)],
    "metastatic_cancer": [(196, 199)],
    "solid_tumor": [(140, 172), (174, 195)],
    "weight_loss": [(260, 263)],
    "psychoses": [(295, 298)],
}
# Matched on the text before the dot, or on a text prefix:
STEM_OR_PREFIX_FLAGS = {
    "alcohol_abuse": (["291", "303"], ["305.0"]),
    "drug_abuse": (["292", "304"], ["305.2", "305.3", "305.4", "305.5", "305.6", "305.7", "305.8", "305.9"]),
    "depression": (["311"], ["296.2", "296.3", "300.4"]),
}
COMORBIDITY_FLAGS = list(STEM_FLAGS) + list(RANGE_FLAGS) + list(STEM_OR_PREFIX_FLAGS)


def clean(code: Column) -> Column:
    """The code with surrounding spaces removed (null stays null)."""
    return F.trim(code)


def number(code: Column) -> Column:
    """The code as a double when it is a plain decimal, else null (V/E codes, junk, null)."""
    text = clean(code)
    return F.when(text.rlike(_NUMBER_PATTERN), text.cast("double"))


@dataclass(frozen=True)
class Code:
    """A diagnosis code read once: trimmed ``text`` and numeric value ``x``.

    Rules take a ``Code`` so a wide table can parse each code in one projection and let
    every rule refer to the parsed columns, instead of re-parsing per rule.
    """

    text: Column
    x: Column

    @staticmethod
    def of(code: Column) -> "Code":
        return Code(clean(code), number(code))

    @staticmethod
    def staged(prefix: str) -> "Code":
        """The parsed columns written by :func:`parse_columns` under ``prefix``."""
        return Code(F.col(f"{prefix}_text"), F.col(f"{prefix}_x"))


def parse_columns(code: Column, prefix: str) -> list[Column]:
    """Columns ``<prefix>_text`` and ``<prefix>_x`` for :meth:`Code.staged`."""
    return [clean(code).alias(f"{prefix}_text"), number(code).alias(f"{prefix}_x")]


def _as_code(code: "Column | Code") -> Code:
    return code if isinstance(code, Code) else Code.of(code)


def _starts(text: Column, letter: str) -> Column:
    return F.substring(text, 1, 1) == letter


def _rule_match(x: Column, ranges, int_parts, half_open: bool = False) -> Column:
    conds = []
    for lo, hi in ranges:
        conds.append((x >= lo) & ((x < hi) if half_open else (x <= hi)))
    for part in int_parts:
        conds.append(F.floor(x) == part)
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _compile(x: Column, rules, default, half_open: bool = False) -> Column:
    expr = None
    for label, ranges, parts in rules:
        cond = _rule_match(x, ranges, parts, half_open)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def group(code: "Column | Code") -> Column:
    """One of eleven clinical groups (null code: ``Other``; empty: ``Missing``)."""
    c = _as_code(code)
    text, x = c.text, c.x
    ranged = None
    for label, ranges, parts in GROUP_RULES:
        cond = ((x >= 250) & (x < 251)) if label == "Diabetes" else _rule_match(x, ranges, parts)
        ranged = F.when(cond, F.lit(label)) if ranged is None else ranged.when(cond, F.lit(label))
    return (
        F.when(text.isNull(), F.lit("Other"))
        .when(text == "", F.lit("Missing"))
        .when(_starts(text, "V") | _starts(text, "E"), F.lit("External/Supplemental"))
        .when(x.isNull(), F.lit("Other"))
        .otherwise(ranged.otherwise(F.lit("Other")))
    )


def chapter(code: "Column | Code") -> Column:
    """ICD-9 chapter (null code: ``Other``; empty: ``Missing``; V and E codes by letter)."""
    c = _as_code(code)
    text = c.text
    return (
        F.when(text.isNull(), F.lit("Other"))
        .when(text == "", F.lit("Missing"))
        .when(_starts(text, "V"), F.lit("Supplementary V"))
        .when(_starts(text, "E"), F.lit("External E"))
        .otherwise(_compile(c.x, CHAPTER_RULES, "Other"))
    )


def prefix3(code: "Column | Code") -> Column:
    """First three characters before the first dot (V/E codes: first three characters).

    A null code reads as the text ``Missing``, giving ``Mis``; an empty code gives ``Missing``.
    """
    text = _as_code(code).text
    return (
        F.when(text.isNull(), F.lit("Mis"))
        .when(text == "", F.lit("Missing"))
        .when(_starts(text, "V") | _starts(text, "E"), F.substring(text, 1, 3))
        .otherwise(F.substring(F.substring_index(text, ".", 1), 1, 3))
    )


def level1(code: "Column | Code") -> Column:
    """Older first-level integer coding 0-8 on half-open ranges (0: anything else)."""
    return _compile(_as_code(code).x, LEVEL1_RULES, 0, half_open=True).cast("int")


def level2(code: "Column | Code") -> Column:
    """Older second-level integer coding 0-22 on half-open ranges (0: anything else)."""
    return _compile(_as_code(code).x, LEVEL2_RULES, 0, half_open=True).cast("int")


def stem(code: "Column | Code") -> Column:
    """Text before the first dot of the trimmed code."""
    return F.substring_index(_as_code(code).text, ".", 1)


def comorbidity_match(codes: "list[Column | Code]", flag: str) -> Column:
    """1 when any of the codes sets the comorbidity ``flag``, else 0 (never null)."""
    conds = []
    for code in [_as_code(c) for c in codes]:
        if flag in STEM_FLAGS:
            conds.append(stem(code).isin(STEM_FLAGS[flag]))
        elif flag in RANGE_FLAGS:
            conds.append(_rule_match(code.x, RANGE_FLAGS[flag], []))
        else:
            stems, prefixes = STEM_OR_PREFIX_FLAGS[flag]
            c = stem(code).isin(stems)
            for p in prefixes:
                c = c | code.text.startswith(p)
            conds.append(c)
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out.cast("int")
