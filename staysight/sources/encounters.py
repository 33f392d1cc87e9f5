"""Reading the encounter export.

The export holds one hospital stay per row. Missing text is the literal ``?``; the value
``None`` in a lab column means "test not done" and is kept as text. Some rows are exact
repeats of another row (same ``encounter_id``, same content). A *stay* is one distinct
``encounter_id`` with ``?`` read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from staysight.session import shuffled

# Columns of the export, in file order: (name, type).
ID_COLUMNS = ["encounter_id", "patient_nbr"]
ADMIN_ID_COLUMNS = ["admission_type_id", "discharge_disposition_id", "admission_source_id"]

# The eight count columns, in the order the profiles report them.
COUNT_COLUMNS = [
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
]

# The 23 diabetes drug columns, in file order (combination drugs joined by "_").
DRUG_COLUMNS = [
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
]

DIAG_COLUMNS = ["diag_1", "diag_2", "diag_3"]

_L, _I, _S = LongType(), IntegerType(), StringType()

ENCOUNTER_FIELDS = (
    [("encounter_id", _L), ("patient_nbr", _L)]
    + [("race", _S), ("gender", _S), ("age", _S), ("weight", _S)]
    + [(c, _I) for c in ADMIN_ID_COLUMNS]
    + [("time_in_hospital", _I), ("payer_code", _S), ("medical_specialty", _S)]
    + [(c, _I) for c in ["num_lab_procedures", "num_procedures", "num_medications"]]
    + [(c, _I) for c in ["number_outpatient", "number_emergency", "number_inpatient"]]
    + [(c, _S) for c in DIAG_COLUMNS]
    + [("number_diagnoses", _I), ("max_glu_serum", _S), ("a1c_result", _S)]
    + [(c, _S) for c in DRUG_COLUMNS]
    + [("change", _S), ("diabetes_med", _S), ("readmitted", _S)]
)

ENCOUNTER_SCHEMA = StructType([StructField(n, t, True) for n, t in ENCOUNTER_FIELDS])
ENCOUNTER_COLUMNS = [n for n, _ in ENCOUNTER_FIELDS]
STRING_COLUMNS = [n for n, t in ENCOUNTER_FIELDS if isinstance(t, StringType)]
INT_COLUMNS = [n for n, t in ENCOUNTER_FIELDS if isinstance(t, IntegerType)]
# Text columns used as categories: every string column except the outcome.
TEXT_COLUMNS = [c for c in STRING_COLUMNS if c != "readmitted"]

# Discharge dispositions that end eligibility: expired (11, 19, 20, 21) or hospice (13, 14).
INELIGIBLE_DISCHARGE_IDS = [11, 13, 14, 19, 20, 21]

MISSING_TEXT = "?"


def read_encounters(spark: SparkSession, path: str) -> DataFrame:
    """The raw export with its declared schema; nothing else is changed."""
    return spark.read.schema(ENCOUNTER_SCHEMA).parquet(path)


def read_encounters_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export with the declared schema.

    Only ``?`` marks a missing value (it is read as null in every column); ``None`` and
    empty text are kept as text. The result feeds :func:`stays_from_export` like the
    Parquet export does.
    """
    return (
        spark.read.schema(ENCOUNTER_SCHEMA)
        .option("header", True)
        .option("nullValue", MISSING_TEXT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_encounters_csv(df: DataFrame, path: str) -> None:
    """Write an export as headered CSV with ``?`` for missing values (readable by
    :func:`read_encounters_csv`). Spaces around text are kept, since they are part of
    the stored values."""
    (
        df.write.option("header", True)
        .option("nullValue", MISSING_TEXT)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("error")
        .csv(path)
    )


def null_sentinels(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Read the literal ``?`` as null in the given (default: all string) columns."""
    targets = set(columns if columns is not None else STRING_COLUMNS)
    return df.select(
        *[
            (F.when(F.col(c) != MISSING_TEXT, F.col(c)).alias(c) if c in targets else F.col(c))
            for c in df.columns
        ]
    )


def stays_from_export(raw: DataFrame) -> DataFrame:
    """One row per ``encounter_id`` with ``?`` as null.

    Copies of a stay are identical, so any representative is the stay. Few rows are copies, so
    rows are dealt by ``encounter_id`` as they are, and the first of each id is kept. Dropping
    duplicates by an aggregate sorts rows twice and copies every column on its own, which takes
    several times as long. Columns that later projections drop are pruned by the optimizer.
    """
    copies = Window.partitionBy("encounter_id").orderBy("encounter_id")
    numbered = raw.repartition("encounter_id").withColumn("__copy", F.row_number().over(copies))
    return null_sentinels(numbered.where("__copy = 1").drop("__copy"))


def read_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stays of ``<data_dir>/encounters.parquet``."""
    return stays_from_export(read_encounters(spark, f"{data_dir}/encounters.parquet"))


def read_dated_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with their days from ``<data_dir>/stay_dates.parquet``: ``admitted_on`` and ``discharged_on``.

    A stay is discharged ``time_in_hospital`` days after admission; those without a day of
    admission are left out.
    """
    dates = spark.read.parquet(f"{data_dir}/stay_dates.parquet").select("encounter_id", "admitted_on")
    dated = read_stays(spark, data_dir).join(shuffled(dates.dropna().dropDuplicates(["encounter_id"])), "encounter_id")
    return dated.withColumn("discharged_on", F.date_add("admitted_on", F.col("time_in_hospital")))


def is_eligible(discharge: Column | None = None) -> Column:
    """True unless the stay ended in death or hospice."""
    d = discharge if discharge is not None else F.col("discharge_disposition_id")
    return ~F.coalesce(d.isin(INELIGIBLE_DISCHARGE_IDS), F.lit(False))


def readmit30(readmitted: Column | None = None) -> Column:
    """1 when readmitted within 30 days (``<30``), else 0."""
    r = readmitted if readmitted is not None else F.col("readmitted")
    return F.coalesce(r == "<30", F.lit(False)).cast("int")


def readmit_any(readmitted: Column | None = None) -> Column:
    """1 when readmitted at all (``<30`` or ``>30``), else 0."""
    r = readmitted if readmitted is not None else F.col("readmitted")
    return F.coalesce(r.isin("<30", ">30"), F.lit(False)).cast("int")


def eligible_stays(stays: DataFrame) -> DataFrame:
    """Stays that did not end in death or hospice, with the 30-day ``label``."""
    return stays.filter(is_eligible()).withColumn("label", readmit30())
