"""Per-stay feature jobs: rule families, then the composed base, engineered and final tables.

Every family is a list of native expressions over one stay row, so a table of many
families is one projection (a single whole-stage-codegen span over the scan); the only
shuffle is the stay dedup, plus one window exchange for the history columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions import admin as A
from staysight.functions import demographics as D
from staysight.functions import diagnosis as Dx
from staysight.functions import medication as Med
from staysight.functions import utilization as U
from staysight.plans.common import stays, stays_sql, with_ctes
from staysight.sources.encounters import (
    DIAG_COLUMNS,
    DRUG_COLUMNS,
    eligible_stays,
)

MISSING = "Missing"


def _c(name: str) -> Column:
    return F.col(name)


# ---------------------------------------------------------------- rule families


def _code(i: int) -> Dx.Code:
    """The staged (parsed once) code of diagnosis slot ``i`` (1-3)."""
    return Dx.Code.staged(f"__d{i}")


def _chapter(i: int) -> Column:
    return F.col(f"__d{i}_chapter")


def stage_codes(df: DataFrame) -> DataFrame:
    """Add parsed diagnosis codes and their chapters as helper columns (``__d*``).

    Parsing in its own projection, and chapters in the next, lets every rule refer to
    these columns; the optimizer keeps the projections apart rather than copying the
    parser into each of the dozens of rules that read it.
    """
    parsed = df.select("*", *[x for i, c in enumerate(DIAG_COLUMNS, 1) for x in Dx.parse_columns(F.col(c), f"__d{i}")])
    return parsed.select("*", *[Dx.chapter(_code(i)).alias(f"__d{i}_chapter") for i in (1, 2, 3)])


def diagnosis_group_columns() -> list[Column]:
    return [Dx.group(_code(i)).alias(f"{c}_group") for i, c in enumerate(DIAG_COLUMNS, 1)]


def diagnosis_code_columns() -> list[Column]:
    cols = []
    for i, c in enumerate(DIAG_COLUMNS, 1):
        cols += [
            _chapter(i).alias(f"{c}_chapter"),
            Dx.prefix3(_code(i)).alias(f"{c}_prefix3"),
            _code(i).x.alias(f"{c}_numeric"),
        ]
    return cols


def _chapter_slug(ch: str) -> str:
    return ch.lower().replace("/", "_")


def diagnosis_profile_columns() -> list[Column]:
    chapters = [_chapter(i) for i in (1, 2, 3)]
    cols = []
    for ch in Dx.PROFILED_CHAPTERS:
        count = sum((F.coalesce(x == ch, F.lit(False)).cast("int") for x in chapters), F.lit(0)).cast("int")
        slug = _chapter_slug(ch)
        cols += [(count > 0).cast("int").alias(f"diag_any_{slug}"), count.alias(f"diag_count_{slug}")]
    c1, c2, c3 = chapters
    cols += [
        F.size(F.array_distinct(F.array(c1, c2, c3))).cast("int").alias("diag_unique_chapters"),
        (c1 == c2).cast("int").alias("diag_primary_secondary_same_chapter"),
        ((c1 == c2) & (c2 == c3)).cast("int").alias("diag_all_same_chapter"),
    ]
    return cols


def comorbidity_columns() -> list[Column]:
    codes = [_code(i) for i in (1, 2, 3)]
    flags = [Dx.comorbidity_match(codes, f) for f in Dx.COMORBIDITY_FLAGS]
    total = sum(flags, F.lit(0)).cast("int")
    return [f.alias(f"cm_{n}") for f, n in zip(flags, Dx.COMORBIDITY_FLAGS)] + [
        total.alias("comorbidity_count"),
        (total >= 2).cast("int").alias("has_major_comorbidity"),
    ]


def diagnosis_level_columns() -> list[Column]:
    cols = []
    for i, c in enumerate(DIAG_COLUMNS, 1):
        cols += [Dx.level1(_code(i)).alias(f"{c}_level1"), Dx.level2(_code(i)).alias(f"{c}_level2")]
    return cols


def admin_group_columns(mode: str = "paper") -> list[Column]:
    t, d, s = _c("admission_type_id"), _c("discharge_disposition_id"), _c("admission_source_id")
    if mode == "paper":
        return [
            A.recode(t, A.PAPER_ADMISSION_TYPE, A.PAPER_ADMISSION_TYPE_DEFAULT).alias("admission_type_group"),
            A.recode(d, A.PAPER_DISCHARGE, A.PAPER_DISCHARGE_DEFAULT).alias("discharge_disposition_group"),
            A.recode(s, A.PAPER_SOURCE, A.PAPER_SOURCE_DEFAULT).alias("admission_source_group"),
        ]
    if mode == "detailed":
        return [
            A.recode(t, A.DETAILED_ADMISSION_TYPE, A.DETAILED_DEFAULT).alias("admission_type_group"),
            A.recode(d, A.DETAILED_DISCHARGE, A.DETAILED_DEFAULT).alias("discharge_disposition_group"),
            A.recode(s, A.DETAILED_SOURCE, A.DETAILED_DEFAULT).alias("admission_source_group"),
        ]
    if mode == "raw_ids":
        return [
            A.raw_label("admission_type", t).alias("admission_type_raw"),
            A.raw_label("discharge", d).alias("discharge_disposition_raw"),
            A.raw_label("source", s).alias("admission_source_raw"),
        ]
    raise ValueError(f"unknown admin mode: {mode}")


def admin_flag_columns() -> list[Column]:
    flags = {name: A.flag(_c(col), ids) for name, col, ids in A.ADMIN_FLAGS}
    prior_inpatient = F.coalesce(_c("number_inpatient") > 0, F.lit(False)).cast("int")
    return [f.alias(n) for n, f in flags.items()] + [
        (flags["discharged_transfer_facility"] * prior_inpatient).alias("transfer_or_facility_x_prior_inpatient"),
        (flags["discharged_home_health"] * D.elderly(_c("age"))).alias("home_health_x_elderly"),
    ]


def age_columns() -> list[Column]:
    age = _c("age")
    return [
        D.age_group_paper(age).alias("age_group_paper"),
        D.age_midpoint(age).alias("age_midpoint"),
        D.age_ordinal(age).alias("age_ordinal"),
    ]


def medication_summary_columns() -> list[Column]:
    return [
        Med.meds_used().alias("num_diabetes_meds_used"),
        Med.meds_changed().alias("num_diabetes_med_changes"),
        F.coalesce(_c("change") == "Ch", F.lit(False)).cast("int").alias("any_medication_changed"),
    ]


def utilization_total_columns() -> list[Column]:
    total = U.service_utilization()
    return [
        total.alias("service_utilization"),
        U.log1p_of(_c("number_outpatient")).alias("log1p_number_outpatient"),
        U.log1p_of(_c("number_emergency")).alias("log1p_number_emergency"),
        U.log1p_of(_c("number_inpatient")).alias("log1p_number_inpatient"),
        U.log1p_of(total).alias("log1p_service_utilization"),
    ]


def count_bucket_columns() -> list[Column]:
    return [
        U.count_bucket(_c("number_inpatient"), U.VISIT_BINS).alias("prior_inpatient_bucket"),
        U.count_bucket(_c("number_emergency"), U.VISIT_BINS).alias("prior_emergency_bucket"),
        U.count_bucket(U.service_utilization(), U.TOTAL_BINS).alias("service_utilization_bucket"),
    ]


def categorical_cross_columns() -> list[Column]:
    ch1, ch2 = _chapter(1), _chapter(2)
    age = D.age_group_paper(_c("age"))
    return [
        F.concat_ws("__", ch1, ch2).alias("diag12_chapter_pair"),
        F.concat_ws("__", age, ch1).alias("age_diag1_chapter"),
        F.concat_ws("__", A.raw_label("discharge", _c("discharge_disposition_id")), ch1).alias("discharge_diag1_chapter"),
        F.concat_ws("__", A.raw_label("source", _c("admission_source_id")), ch1).alias("source_diag1_chapter"),
    ]


# Older-study recodes: merged ids (old -> new), two-valued text and drug use as 0/1,
# labs as 1 (high) / 0 (normal) / -99 (not measured).
RECODE_ADMISSION_TYPE = {2: 1, 7: 1, 6: 5, 8: 5}
RECODE_DISCHARGE = {6: 1, 8: 1, 9: 1, 13: 1, 3: 2, 4: 2, 5: 2, 14: 2, 22: 2, 23: 2, 24: 2, 12: 10, 15: 10, 16: 10, 17: 10, 25: 18, 26: 18}
RECODE_SOURCE = {2: 1, 3: 1, 5: 4, 6: 4, 10: 4, 22: 4, 25: 4, 15: 9, 17: 9, 20: 9, 21: 9, 13: 11, 14: 11}


def _merge_ids(col: Column, mapping: dict[int, int]) -> Column:
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(lookup[col], col).cast("int")


def _lab_code(col: Column, high: list[str]) -> Column:
    return F.when(col.isin(high), 1).when(col == "Norm", 0).when(col == "None", -99).cast("int")


def value_recode_columns() -> list[Column]:
    return [
        _merge_ids(_c("admission_type_id"), RECODE_ADMISSION_TYPE).alias("admission_type_id"),
        _merge_ids(_c("discharge_disposition_id"), RECODE_DISCHARGE).alias("discharge_disposition_id"),
        _merge_ids(_c("admission_source_id"), RECODE_SOURCE).alias("admission_source_id"),
        F.coalesce(_c("change") == "Ch", F.lit(False)).cast("int").alias("change"),
        F.coalesce(_c("gender") == "Male", F.lit(False)).cast("int").alias("gender"),
        F.coalesce(_c("diabetes_med") == "Yes", F.lit(False)).cast("int").alias("diabetes_med"),
        _lab_code(_c("a1c_result"), Med.A1C_HIGH).alias("a1c_result"),
        _lab_code(_c("max_glu_serum"), Med.GLUCOSE_HIGH).alias("max_glu_serum"),
    ] + [Med.used(_c(d)).alias(d) for d in DRUG_COLUMNS]


# The nine column pairs multiplied by the older model study, in its order; ``age`` is the
# decade midpoint, ``change`` 1 for a recorded medication change, ``numchange`` the number
# of drugs whose dose went up or down.
INTERACTION_PAIRS = [
    ("num_medications", "time_in_hospital"),
    ("num_medications", "num_procedures"),
    ("time_in_hospital", "num_lab_procedures"),
    ("num_medications", "num_lab_procedures"),
    ("num_medications", "number_diagnoses"),
    ("age", "number_diagnoses"),
    ("change", "num_medications"),
    ("number_diagnoses", "time_in_hospital"),
    ("num_medications", "numchange"),
]


def numeric_interaction_columns() -> list[Column]:
    inputs = {
        "age": D.age_midpoint(_c("age")),
        "change": F.coalesce(_c("change") == "Ch", F.lit(False)).cast("double"),
        "numchange": Med.meds_changed().cast("double"),
    }

    def value(name: str) -> Column:
        return inputs.get(name, _c(name).cast("double"))

    return [(value(a) * value(b)).alias(f"{a}|{b}") for a, b in INTERACTION_PAIRS]


# ---------------------------------------------------------------- single-family jobs


def _per_stay(spark: SparkSession, data_dir: str, cols: list[Column]) -> DataFrame:
    return stage_codes(stays(spark, data_dir)).select("encounter_id", *cols)


def diagnosis_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis slot mapped to one of eleven clinical groups."""
    return _per_stay(spark, data_dir, diagnosis_group_columns())


def diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapter, three-character prefix and numeric value of each diagnosis slot."""
    return _per_stay(spark, data_dir, diagnosis_code_columns())


def diagnosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chapter presence and counts over the three slots, distinct chapters, agreement."""
    return _per_stay(spark, data_dir, diagnosis_profile_columns())


def comorbidity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """29 comorbidity flags, their count and a two-or-more flag."""
    return _per_stay(spark, data_dir, comorbidity_columns())


def diagnosis_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older two-level integer coding of each diagnosis slot."""
    return _per_stay(spark, data_dir, diagnosis_level_columns())


def admin_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper-style coarse groups of the three administrative ids."""
    return _per_stay(spark, data_dir, admin_group_columns("paper"))


def admin_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrative membership flags and two products."""
    return _per_stay(spark, data_dir, admin_flag_columns())


def age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age decade as a three-level group, a midpoint and an ordinal."""
    return _per_stay(spark, data_dir, age_columns())


def medication_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs used and changed per stay, and the recorded change flag."""
    return _per_stay(spark, data_dir, medication_summary_columns())


def medication_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """25 status-count, drug-class and insulin columns per stay."""
    return _per_stay(spark, data_dir, Med.medication_detail_columns())


def utilization_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total prior service use and log1p transforms of the visit counts."""
    return _per_stay(spark, data_dir, utilization_total_columns())


def count_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right-closed text bins of prior inpatient, emergency and total visits."""
    return _per_stay(spark, data_dir, count_bucket_columns())


def utilization_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """26 utilisation thresholds, per-day ratios and products."""
    return _per_stay(spark, data_dir, U.utilization_columns())


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """HbA1c and glucose measured / high / very high flags and drug-change products."""
    return _per_stay(spark, data_dir, Med.lab_columns())


def categorical_crosses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis chapters crossed with each other, age group, discharge and source."""
    return _per_stay(spark, data_dir, categorical_cross_columns())


def numeric_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of nine count pairs per stay, named ``a|b``."""
    return _per_stay(spark, data_dir, numeric_interaction_columns())


def value_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged integer codes of ids, two-valued text, drug use and labs."""
    return _per_stay(spark, data_dir, value_recode_columns())


# ---------------------------------------------------------------- composed tables


@dataclass(frozen=True)
class FeatureConfig:
    """Mode switches of the base feature table (defaults are the first listed values)."""

    diagnosis: str = "groups_only"  # groups_only | groups_plus_raw | raw_only
    admin: str = "paper"  # paper | detailed | raw_ids
    age: str = "paper"  # paper | raw
    gender: str = "drop"  # drop | keep
    weight: str = "drop"  # drop | indicator | category
    medication: str = "drop_rare"  # drop_rare | summaries_only | keep_all
    utilization: str = "raw_plus_sum"  # raw_plus_sum | log_plus_raw | log_and_bucket
    payer_specialty: str = "keep"  # keep | drop


# The configuration of the final feature table.
FINAL_CONFIG = FeatureConfig(
    diagnosis="groups_only",
    admin="raw_ids",
    age="paper",
    gender="keep",
    weight="indicator",
    medication="summaries_only",
    utilization="log_plus_raw",
    payer_specialty="keep",
)


@dataclass(frozen=True)
class Families:
    """Engineered families switched on top of the base table."""

    diagnosis_detail: bool = True
    comorbidity: bool = True
    medication_detail: bool = True
    utilization: bool = True
    admin_flags: bool = True
    labs: bool = True
    crosses: bool = True


def _filled(name: str) -> Column:
    return F.coalesce(_c(name), F.lit(MISSING)).alias(name)


def base_feature_columns(cfg: FeatureConfig) -> list[Column]:
    """The base table's columns under the eight mode switches."""
    cols: list[Column] = [_filled("race")]
    if cfg.gender == "keep":
        cols.append(_filled("gender"))
    elif cfg.gender != "drop":
        raise ValueError(f"unknown gender mode: {cfg.gender}")
    if cfg.age == "paper":
        cols.append(D.age_group_paper(_c("age")).alias("age_group_paper"))
    elif cfg.age == "raw":
        cols.append(F.coalesce(_c("age"), F.lit(MISSING)).alias("age_raw"))
    else:
        raise ValueError(f"unknown age mode: {cfg.age}")
    cols += admin_group_columns(cfg.admin)
    cols += [_c(c) for c in ["time_in_hospital", "num_lab_procedures", "num_procedures", "num_medications", "number_diagnoses"]]
    if cfg.payer_specialty == "keep":
        cols += [_filled("payer_code"), _filled("medical_specialty")]
    elif cfg.payer_specialty != "drop":
        raise ValueError(f"unknown payer mode: {cfg.payer_specialty}")
    if cfg.diagnosis in ("groups_only", "groups_plus_raw"):
        cols += diagnosis_group_columns()
    if cfg.diagnosis in ("groups_plus_raw", "raw_only"):
        cols += [_filled(c) for c in DIAG_COLUMNS]
    if cfg.diagnosis not in ("groups_only", "groups_plus_raw", "raw_only"):
        raise ValueError(f"unknown diagnosis mode: {cfg.diagnosis}")
    cols += [
        F.coalesce(_c("max_glu_serum"), F.lit("None")).alias("max_glu_serum"),
        F.coalesce(_c("a1c_result"), F.lit("None")).alias("a1c_result"),
        _filled("change"),
        _filled("diabetes_med"),
    ]
    if cfg.weight == "indicator":
        cols.append(_c("weight").isNotNull().cast("int").alias("weight_recorded"))
    elif cfg.weight == "category":
        cols.append(F.coalesce(_c("weight"), F.lit(MISSING)).alias("weight_category"))
    elif cfg.weight != "drop":
        raise ValueError(f"unknown weight mode: {cfg.weight}")
    summaries = medication_summary_columns()[:2]
    if cfg.medication == "drop_rare":
        cols += [_filled(d) for d in Med.COMMON_DRUGS] + summaries
    elif cfg.medication == "summaries_only":
        cols += summaries
    elif cfg.medication == "keep_all":
        cols += [_filled(d) for d in DRUG_COLUMNS] + summaries
    else:
        raise ValueError(f"unknown medication mode: {cfg.medication}")
    raw_visits = [_c("number_outpatient"), _c("number_emergency"), _c("number_inpatient")]
    totals = utilization_total_columns()
    if cfg.utilization == "raw_plus_sum":
        cols += raw_visits + [totals[0]]
    elif cfg.utilization == "log_plus_raw":
        cols += raw_visits + totals
    elif cfg.utilization == "log_and_bucket":
        cols += totals[1:] + count_bucket_columns()
    else:
        raise ValueError(f"unknown utilization mode: {cfg.utilization}")
    return cols


def engineered_columns(fam: Families) -> list[Column]:
    """Engineered families; an interaction is left out when a family it needs is off."""
    cols: list[Column] = []
    if fam.diagnosis_detail:
        cols += diagnosis_code_columns() + diagnosis_profile_columns()
    if fam.comorbidity:
        cols += comorbidity_columns()
    if fam.medication_detail:
        cols += Med.medication_detail_columns()
    if fam.utilization:
        cols += [c for c in U.utilization_columns()]
    if fam.admin_flags:
        flags = admin_flag_columns()
        cols += flags if fam.utilization else flags[:-2]
    if fam.labs:
        labs = Med.lab_columns()
        cols += labs if fam.medication_detail else labs[:6]
    if fam.crosses and fam.diagnosis_detail:
        cols += categorical_cross_columns()
    return cols


def feature_table(cohort: DataFrame, cfg: FeatureConfig, fam: Families | None) -> DataFrame:
    """Key and label columns plus the base (and optionally engineered) features.

    A column produced by two families (such as the age midpoint) is kept once, at its
    first position.
    """
    keys = [c for c in ("encounter_id", "patient_nbr", "label", "split") if c in cohort.columns]
    cols = base_feature_columns(cfg) + (engineered_columns(fam) if fam is not None else [])
    wide = stage_codes(cohort).select(*[_c(k) for k in keys], *cols)
    names = wide.columns
    tmp = [f"__f{i}" for i in range(len(names))]
    wide = wide.toDF(*tmp)
    seen: set[str] = set()
    keep = []
    for t, n in zip(tmp, names):
        if n not in seen:
            seen.add(n)
            keep.append(F.col(t).alias(n))
    return wide.select(*keep)


def base_features(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Base feature table of eligible stays under the given mode switches."""
    return feature_table(eligible_stays(stays(spark, data_dir)), cfg, None)


def engineered_features(
    spark: SparkSession, data_dir: str, cfg: FeatureConfig = FINAL_CONFIG, fam: Families = Families()
) -> DataFrame:
    """Base table plus the switchable engineered families."""
    return feature_table(eligible_stays(stays(spark, data_dir)), cfg, fam)


def final_features(cohort: DataFrame) -> DataFrame:
    """All engineered families on the final base configuration, plus patient history."""
    from staysight.plans.history import history_columns

    engineered = feature_table(cohort, FINAL_CONFIG, Families())
    return history_columns(cohort, engineered)


def final_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final 199-column feature table of eligible stays (keys and label beside it)."""
    return final_features(eligible_stays(stays(spark, data_dir)))


# Ablation views: case-insensitive substrings that select or drop columns by name.
VIEW_PATTERNS = {
    "drop_utilization": ["number_outpatient", "number_emergency", "number_inpatient", "prior_", "utilization", "frequent_acute", "frequent_inpatient"],
    "drop_admin": ["admission_type", "admission_source", "discharge", "emergency_or_urgent_admission", "elective_admission", "emergency_room_source", "transfer_source", "home_health", "left_ama"],
    "drop_diagnosis": ["diag_", "cm_", "comorbidity"],
    "drop_medication": ["med_", "insulin", "diabetes_med", "change", "num_diabetes_med"],
    "drop_lab": ["a1c", "max_glu", "glucose"],
}
KEEP_ADMIN_UTILIZATION = ["admission", "discharge", "source", "time_in_hospital", "number_outpatient", "number_emergency", "number_inpatient", "service_utilization", "prior_", "age", "race", "gender", "payer", "specialty", "weight"]


def view_columns(columns: list[str]) -> dict[str, list[str]]:
    """The seven views: all, five drop-a-family, and keep admin plus utilisation."""
    def hit(name: str, pats: list[str]) -> bool:
        low = name.lower()
        return any(p.lower() in low for p in pats)

    views = {"all": list(columns)}
    for view, pats in VIEW_PATTERNS.items():
        views[view] = [c for c in columns if not hit(c, pats)]
    views["keep_admin_utilization"] = [c for c in columns if hit(c, KEEP_ADMIN_UTILIZATION)]
    return views


def feature_group_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view's member columns with their filled-row count over the final table.

    Membership comes from column names; the counts come from one aggregate over the
    whole feature table, so the job reads every stay.
    """
    table = final_feature_table(spark, data_dir)
    features = [c for c in table.columns if c not in ("encounter_id", "patient_nbr", "label", "split")]
    counts = table.agg(*[F.count(_c(c)).alias(c) for c in features]).first().asDict()
    rows = []
    for view, cols in view_columns(features).items():
        for i, c in enumerate(cols):
            rows.append((view, len(cols), i + 1, c, int(counts[c])))
    return spark.createDataFrame(rows, "view string, view_width int, position int, column_name string, non_null bigint")


# ---------------------------------------------------------------- oracle SQL

def _sql_number(col: str) -> str:
    t = f"trim({col})"
    return f"(CASE WHEN regexp_full_match({t}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({t} AS DOUBLE) END)"


def _sql_rules(x: str, rules, default: str) -> str:
    parts = []
    for label, ranges, ints in rules:
        conds = [f"({x} >= {lo} AND {x} <= {hi})" for lo, hi in ranges] + [f"floor({x}) = {p}" for p in ints]
        if label == "Diabetes":
            conds = [f"({x} >= 250 AND {x} < 251)"]
        parts.append(f"WHEN {' OR '.join(conds)} THEN '{label}'")
    return f"CASE {' '.join(parts)} ELSE '{default}' END"


def _sql_group(col: str) -> str:
    t, x = f"trim({col})", _sql_number(col)
    return (
        f"CASE WHEN {col} IS NULL THEN 'Other' WHEN {t} = '' THEN 'Missing' "
        f"WHEN left({t}, 1) IN ('V', 'E') THEN 'External/Supplemental' WHEN {x} IS NULL THEN 'Other' "
        f"ELSE {_sql_rules(x, Dx.GROUP_RULES, 'Other')} END"
    )


def _sql_chapter(col: str) -> str:
    t, x = f"trim({col})", _sql_number(col)
    return (
        f"CASE WHEN {col} IS NULL THEN 'Other' WHEN {t} = '' THEN 'Missing' "
        f"WHEN left({t}, 1) = 'V' THEN 'Supplementary V' WHEN left({t}, 1) = 'E' THEN 'External E' "
        f"ELSE {_sql_rules(x, Dx.CHAPTER_RULES, 'Other')} END"
    )


def _sql_prefix(col: str) -> str:
    t = f"trim({col})"
    return (
        f"CASE WHEN {col} IS NULL THEN 'Mis' WHEN {t} = '' THEN 'Missing' "
        f"WHEN left({t}, 1) IN ('V', 'E') THEN left({t}, 3) ELSE left(split_part({t}, '.', 1), 3) END"
    )


DIAGNOSIS_GROUPS_SQL = with_ctes(stays_sql()) + "\nSELECT encounter_id, " + ", ".join(
    f"{_sql_group(c)} AS {c}_group" for c in DIAG_COLUMNS
) + " FROM stays"

DIAGNOSIS_CODES_SQL = with_ctes(stays_sql()) + "\nSELECT encounter_id, " + ", ".join(
    f"{_sql_chapter(c)} AS {c}_chapter, {_sql_prefix(c)} AS {c}_prefix3, {_sql_number(c)} AS {c}_numeric"
    for c in DIAG_COLUMNS
) + " FROM stays"


def _profile_sql() -> str:
    ch = [f"({_sql_chapter(c)})" for c in DIAG_COLUMNS]
    parts = []
    for chap in Dx.PROFILED_CHAPTERS:
        cnt = " + ".join(f"CAST({x} = '{chap}' AS INT)" for x in ch)
        slug = _chapter_slug(chap)
        parts.append(f"CAST(({cnt}) > 0 AS INT) AS diag_any_{slug}, ({cnt}) AS diag_count_{slug}")
    parts.append(f"length(list_distinct([{ch[0]}, {ch[1]}, {ch[2]}])) AS diag_unique_chapters")
    parts.append(f"CAST({ch[0]} = {ch[1]} AS INT) AS diag_primary_secondary_same_chapter")
    parts.append(f"CAST({ch[0]} = {ch[1]} AND {ch[1]} = {ch[2]} AS INT) AS diag_all_same_chapter")
    return with_ctes(stays_sql()) + "\nSELECT encounter_id, " + ", ".join(parts) + " FROM stays"


DIAGNOSIS_PROFILE_SQL = _profile_sql()

ADMIN_GROUPS_SQL = with_ctes(stays_sql()) + """
SELECT encounter_id,
  CASE WHEN admission_type_id IN (1, 2, 7) THEN 'Emergency/Urgent/Trauma' WHEN admission_type_id = 3 THEN 'Elective'
       WHEN admission_type_id IN (5, 6, 8) THEN 'Unknown/Not available' ELSE 'Other/Newborn' END AS admission_type_group,
  CASE WHEN discharge_disposition_id = 1 THEN 'Home' ELSE 'Other' END AS discharge_disposition_group,
  CASE WHEN admission_source_id = 7 THEN 'Emergency room' WHEN admission_source_id IN (1, 2, 3) THEN 'Physician/clinic referral'
       ELSE 'Other' END AS admission_source_group
FROM stays"""

_SQL_DECADE = "(CASE age " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in D.DECADES.items()) + " END)"

ADMIN_FLAGS_SQL = with_ctes(stays_sql()) + f"""
SELECT encounter_id,
  CAST(coalesce(admission_type_id IN (1, 2, 7), false) AS INT) AS emergency_or_urgent_admission,
  CAST(coalesce(admission_type_id = 3, false) AS INT) AS elective_admission,
  CAST(coalesce(discharge_disposition_id = 1, false) AS INT) AS discharged_home,
  CAST(coalesce(discharge_disposition_id = 6, false) AS INT) AS discharged_home_health,
  CAST(coalesce(discharge_disposition_id = 7, false) AS INT) AS left_ama,
  CAST(coalesce(discharge_disposition_id IN (2, 3, 4, 5, 22, 23, 24, 27, 28, 29, 30), false) AS INT) AS discharged_transfer_facility,
  CAST(coalesce(admission_source_id = 7, false) AS INT) AS emergency_room_source,
  CAST(coalesce(admission_source_id IN (4, 5, 6, 10, 18, 22, 25, 26), false) AS INT) AS transfer_source,
  CAST(coalesce(discharge_disposition_id IN (2, 3, 4, 5, 22, 23, 24, 27, 28, 29, 30) AND number_inpatient > 0, false) AS INT)
    AS transfer_or_facility_x_prior_inpatient,
  CAST(coalesce(discharge_disposition_id = 6 AND {_SQL_DECADE} + 5 >= 70, false) AS INT) AS home_health_x_elderly
FROM stays"""

AGE_FEATURES_SQL = with_ctes(stays_sql()) + f"""
SELECT encounter_id,
  CASE WHEN {_SQL_DECADE} < 30 THEN '<=30' WHEN {_SQL_DECADE} < 60 THEN '30-60' ELSE '>60' END AS age_group_paper,
  CAST({_SQL_DECADE} + 5 AS DOUBLE) AS age_midpoint,
  CAST({_SQL_DECADE} / 10 + 1 AS INT) AS age_ordinal
FROM stays"""

MEDICATION_SUMMARY_SQL = with_ctes(stays_sql()) + "\nSELECT encounter_id, " + (
    "(" + " + ".join(f"CAST(coalesce({d} <> 'No', false) AS INT)" for d in DRUG_COLUMNS) + ") AS num_diabetes_meds_used, "
    + "(" + " + ".join(f"CAST(coalesce({d} IN ('Up', 'Down'), false) AS INT)" for d in DRUG_COLUMNS) + ") AS num_diabetes_med_changes, "
    + "CAST(coalesce(change = 'Ch', false) AS INT) AS any_medication_changed"
) + " FROM stays"

def _numeric_interactions_sql() -> str:
    inputs = {
        "age": f"CAST({_SQL_DECADE} + 5 AS DOUBLE)",
        "change": "CAST(coalesce(change = 'Ch', false) AS DOUBLE)",
        "numchange": "CAST(" + " + ".join(f"CAST(coalesce({d} IN ('Up', 'Down'), false) AS INT)" for d in DRUG_COLUMNS) + " AS DOUBLE)",
    }
    cols = ", ".join(
        f"{inputs.get(a, f'CAST({a} AS DOUBLE)')} * {inputs.get(b, f'CAST({b} AS DOUBLE)')} AS \"{a}|{b}\""
        for a, b in INTERACTION_PAIRS
    )
    return with_ctes(stays_sql()) + f"\nSELECT encounter_id, {cols} FROM stays"


NUMERIC_INTERACTIONS_SQL = _numeric_interactions_sql()

UTILIZATION_TOTALS_SQL = with_ctes(stays_sql()) + """
SELECT encounter_id, number_outpatient + number_emergency + number_inpatient AS service_utilization,
  ln(1 + number_outpatient) AS log1p_number_outpatient, ln(1 + number_emergency) AS log1p_number_emergency,
  ln(1 + number_inpatient) AS log1p_number_inpatient,
  ln(1 + number_outpatient + number_emergency + number_inpatient) AS log1p_service_utilization
FROM stays"""

COUNT_BUCKETS_SQL = with_ctes(stays_sql()) + """
SELECT encounter_id,
  CASE WHEN number_inpatient = 0 THEN '0' WHEN number_inpatient = 1 THEN '1' WHEN number_inpatient = 2 THEN '2'
       WHEN number_inpatient BETWEEN 3 AND 999 THEN '3+' ELSE 'nan' END AS prior_inpatient_bucket,
  CASE WHEN number_emergency = 0 THEN '0' WHEN number_emergency = 1 THEN '1' WHEN number_emergency = 2 THEN '2'
       WHEN number_emergency BETWEEN 3 AND 999 THEN '3+' ELSE 'nan' END AS prior_emergency_bucket,
  CASE WHEN s = 0 THEN '0' WHEN s = 1 THEN '1' WHEN s = 2 THEN '2' WHEN s IN (3, 4) THEN '3-4'
       WHEN s BETWEEN 5 AND 999 THEN '5+' ELSE 'nan' END AS service_utilization_bucket
FROM (SELECT *, number_outpatient + number_emergency + number_inpatient AS s FROM stays)"""

LAB_FEATURES_SQL = with_ctes(stays_sql()) + """
SELECT encounter_id,
  CAST(a <> 'None' AS INT) AS a1c_measured, CAST(a IN ('>7', '>8') AS INT) AS a1c_high, CAST(a = '>8' AS INT) AS a1c_very_high,
  CAST(g <> 'None' AS INT) AS glucose_measured, CAST(g IN ('>200', '>300') AS INT) AS glucose_high,
  CAST(g = '>300' AS INT) AS glucose_very_high,
  CAST(a IN ('>7', '>8') AND ic AS INT) AS a1c_high_x_insulin_changed,
  CAST(g IN ('>200', '>300') AND ic AS INT) AS glucose_high_x_insulin_changed,
  CAST(a IN ('>7', '>8') AND up AS INT) AS a1c_high_x_any_med_intensification
FROM (SELECT *, coalesce(a1c_result, 'None') AS a, coalesce(max_glu_serum, 'None') AS g,
             coalesce(insulin IN ('Up', 'Down'), false) AS ic,
             (""" + " OR ".join(f"coalesce({d} = 'Up', false)" for d in DRUG_COLUMNS) + """) AS up
      FROM stays)"""

CATEGORICAL_CROSSES_SQL = with_ctes(stays_sql()) + f"""
SELECT encounter_id,
  {_sql_chapter('diag_1')} || '__' || {_sql_chapter('diag_2')} AS diag12_chapter_pair,
  (CASE WHEN {_SQL_DECADE} < 30 THEN '<=30' WHEN {_SQL_DECADE} < 60 THEN '30-60' ELSE '>60' END) || '__' || {_sql_chapter('diag_1')}
    AS age_diag1_chapter,
  'discharge_' || discharge_disposition_id || '__' || {_sql_chapter('diag_1')} AS discharge_diag1_chapter,
  'source_' || admission_source_id || '__' || {_sql_chapter('diag_1')} AS source_diag1_chapter
FROM stays"""

